-- uses: market_lines, current_codes
SELECT
    year, date, quarter, pchc, market, atc3, molecule, current_code AS packid,
    arg_min(province, row_no) FILTER (province IS NOT NULL) AS province,
    arg_min(city, row_no) FILTER (city IS NOT NULL) AS city,
    arg_min(district, row_no) FILTER (district IS NOT NULL) AS district,
    coalesce(sum(units), 0) AS units,
    coalesce(sum(sales), 0) AS sales
FROM market_lines
JOIN current_codes ON packid IS NOT DISTINCT FROM sent_code
GROUP BY year, date, quarter, pchc, market, atc3, molecule, current_code
