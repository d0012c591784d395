SELECT
    pchc,
    arg_min(province, row_no) FILTER (province IS NOT NULL) AS province,
    arg_min(city, row_no) FILTER (city IS NOT NULL) AS city,
    arg_min(district, row_no) FILTER (district IS NOT NULL) AS district,
    arg_min(hospital, row_no) FILTER (hospital IS NOT NULL) AS hospital,
    arg_min(pop, row_no) FILTER (NOT isnan(pop)) AS pop,
    arg_min(est, row_no) FILTER (NOT isnan(est)) AS est,
    count(*) AS source_rows
FROM site_register
GROUP BY pchc
