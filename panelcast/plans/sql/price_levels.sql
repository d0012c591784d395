-- uses: normalize_panel
WITH sold AS (SELECT * FROM normalize_panel WHERE quarter IN ('2020Q1', '2020Q2') AND sales > 0 AND units > 0)
SELECT level, packid, year, quarter, province, city, price
FROM (
    SELECT 1 AS level, packid, quarter, province, city, sum(sales) / sum(units) AS price FROM sold GROUP BY ALL
    UNION ALL BY NAME
    SELECT 2 AS level, packid, year, province, city, sum(sales) / sum(units) AS price FROM sold GROUP BY ALL
    UNION ALL BY NAME
    SELECT 3 AS level, packid, quarter, province, sum(sales) / sum(units) AS price FROM sold GROUP BY ALL
    UNION ALL BY NAME
    SELECT 4 AS level, packid, year, province, sum(sales) / sum(units) AS price FROM sold GROUP BY ALL
    UNION ALL BY NAME
    SELECT 5 AS level, packid, quarter, sum(sales) / sum(units) AS price FROM sold GROUP BY ALL
    UNION ALL BY NAME
    SELECT 6 AS level, packid, year, sum(sales) / sum(units) AS price FROM sold GROUP BY ALL
)
