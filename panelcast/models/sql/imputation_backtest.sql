-- uses: rated_panel
WITH cells AS (
    SELECT
        qtr, province, city, [qtr, province, city, market, atc3, molecule] AS growth_key, district, pchc, packid, month,
        sum(sales) FILTER (year = '2019') AS before,
        sum(sales) FILTER (year = '2020') AS actual
    FROM rated_panel
    WHERE cnt_min >= 2
    GROUP BY ALL
),
sites AS (SELECT growth_key, pchc, sum(before) AS before, sum(actual) AS actual FROM cells GROUP BY ALL),
others AS (
    SELECT s.growth_key, s.pchc, sum(o.actual) / nullif(sum(o.before), 0) AS growth
    FROM sites s
    JOIN sites o ON s.growth_key IS NOT DISTINCT FROM o.growth_key AND s.pchc IS DISTINCT FROM o.pchc
    GROUP BY ALL
),
tested AS (
    SELECT qtr, province, city, actual, before * if(growth BETWEEN 0.1 AND 10, growth, 1) AS predicted
    FROM cells c
    LEFT JOIN others o ON c.growth_key IS NOT DISTINCT FROM o.growth_key AND c.pchc IS NOT DISTINCT FROM o.pchc
    WHERE before IS NOT NULL AND actual IS NOT NULL
)
SELECT
    qtr, province, city,
    count(*) AS cells,
    sum(actual) AS actual_sales,
    sum(predicted) AS predicted_sales,
    sum(abs(predicted - actual)) AS abs_error,
    sum(abs(predicted - actual)) / nullif(sum(abs(actual)), 0) AS error_rate
FROM tested
GROUP BY ALL
