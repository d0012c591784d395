-- uses: predicted_frame
SELECT
    year, quarter, province, city, market, atc3, molecule, packid, 0 AS flag,
    sum(coalesce(sales, prediction)) AS sales
FROM predicted_frame
WHERE coalesce(sales, prediction) > 0
GROUP BY ALL
