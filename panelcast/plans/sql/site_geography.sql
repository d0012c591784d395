-- uses: site_name_mapping
SELECT
    pchc,
    arg_min(province, precedence) FILTER (province IS NOT NULL) AS province,
    arg_min(city, precedence) FILTER (city IS NOT NULL) AS city,
    arg_min(district, precedence) FILTER (district IS NOT NULL) AS district
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY pchc ORDER BY official DESC, province, city, district, hospital) AS precedence
    FROM site_name_mapping
)
GROUP BY pchc
