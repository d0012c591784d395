-- uses: normalize_panel, load_site_register
WITH reported AS (
    SELECT
        pchc,
        arg_min(province, precedence) FILTER (province IS NOT NULL) AS province,
        arg_min(city, precedence) FILTER (city IS NOT NULL) AS city,
        arg_min(district, precedence) FILTER (district IS NOT NULL) AS district,
        count(*) AS panel_rows
    FROM (
        SELECT *, row_number() OVER (ORDER BY year, date, quarter, market, atc3, molecule, packid) AS precedence
        FROM normalize_panel
    )
    GROUP BY pchc
)
SELECT
    coalesce(p.pchc, r.pchc) AS pchc,
    coalesce(p.province, r.province) AS province,
    coalesce(p.city, r.city) AS city,
    coalesce(p.district, r.district) AS district,
    r.est,
    p.panel_rows IS NOT NULL AS in_panel
FROM reported p
FULL JOIN load_site_register r ON p.pchc IS NOT DISTINCT FROM r.pchc
