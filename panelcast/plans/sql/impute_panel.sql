-- uses: normalize_panel, rated_panel, city_growth
WITH lone_cells AS (
    SELECT
        province, city, district, pchc, market, atc3, molecule, packid, qtr, month,
        if(min(year) = '2019', '2020', '2019') AS missing_year,
        sum(sales) AS sales
    FROM rated_panel
    WHERE cnt_max >= 2 AND year IN ('2019', '2020')
    GROUP BY ALL
    HAVING count(DISTINCT year) = 1
)
SELECT year, date, quarter, province, city, district, pchc, market, atc3, molecule, packid, sales, 0 AS flag1
FROM normalize_panel
UNION ALL
SELECT
    missing_year, missing_year || month, missing_year || c.qtr,
    c.province, c.city, district, pchc, c.market, c.atc3, c.molecule, packid,
    if(missing_year = '2020', sales * coalesce(growth, 1), sales / coalesce(growth, 1)),
    1
FROM lone_cells c
LEFT JOIN city_growth g
  ON [c.qtr, c.province, c.city, c.market, c.atc3, c.molecule]
     IS NOT DISTINCT FROM [g.qtr, g.province, g.city, g.market, g.atc3, g.molecule]
