-- The feed with its recoverable values mended.
-- uses: resolve_uncoded_rows, load_site_register
WITH months AS (
    SELECT DISTINCT date, date[:4] AS year, date[:4] || 'Q' || (date[5:]::INTEGER + 2) // 3 AS quarter
    FROM panel_feed
    WHERE regexp_full_match(date, '[0-9]{4}(0[1-9]|1[0-2])')
)
SELECT f.* REPLACE (
    coalesce(m.year, f.year) AS year,
    coalesce(m.quarter, f.quarter) AS quarter,
    if(regexp_full_match(f.packid, '[0-9]{1,6}'), lpad(f.packid, 7, '0'), f.packid) AS packid,
    upper(trim(f.market, ' ')) AS market,
    upper(trim(f.molecule, ' ')) AS molecule,
    coalesce(f.pchc, u.pchc) AS pchc,
    coalesce(f.province, r.province) AS province,
    coalesce(f.city, r.city) AS city,
    coalesce(f.district, r.district) AS district
)
FROM panel_feed f
LEFT JOIN months m ON f.date = m.date
LEFT JOIN resolve_uncoded_rows u ON f.row_no = u.row_no
LEFT JOIN load_site_register r ON r.pchc = coalesce(f.pchc, u.pchc)
