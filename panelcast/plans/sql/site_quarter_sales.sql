-- uses: impute_panel
SELECT year, quarter, province, city, district, pchc, market, atc3, molecule, packid, sum(sales) AS sales
FROM impute_panel
WHERE year = '2020'
GROUP BY ALL
