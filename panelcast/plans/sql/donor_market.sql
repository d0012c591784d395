-- uses: impute_panel, city_universe
SELECT year, quarter, p.province, p.city, tier, market, atc3, molecule, packid, sum(sales) AS sales, pop, est
FROM impute_panel p
JOIN city_universe c ON [p.province, p.city] IS NOT DISTINCT FROM [c.province, c.city]
WHERE year = '2020'
GROUP BY ALL
