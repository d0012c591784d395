-- uses: market_lines, padded_products
WITH baseline AS (SELECT * FROM market_lines WHERE year = '2019'),
city_sites AS (SELECT city, count(*) AS pchc_n FROM (SELECT DISTINCT city, pchc FROM baseline) GROUP BY city)
SELECT
    year, date, quarter, province, b.city, pchc_n, market, atc3, molecule, prd_desc,
    coalesce(sum(units), 0) AS units,
    coalesce(sum(sales), 0) AS sales
FROM baseline b
JOIN city_sites c ON b.city IS NOT DISTINCT FROM c.city
LEFT JOIN padded_products p ON b.packid IS NOT DISTINCT FROM p.packid
GROUP BY ALL
