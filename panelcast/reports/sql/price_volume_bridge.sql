-- uses: normalize_panel
WITH packs AS (
    SELECT
        province, city, packid,
        sum(sales) FILTER (quarter < '2020') AS s0, sum(units) FILTER (quarter < '2020') AS u0,
        sum(sales) FILTER (quarter > '2020') AS s1, sum(units) FILTER (quarter > '2020') AS u1
    FROM normalize_panel
    WHERE sales > 0 AND units > 0 AND quarter IN ('2019Q1', '2019Q2', '2020Q1', '2020Q2')
    GROUP BY ALL
)
SELECT * REPLACE (
    if(abs(volume_effect) > 1e-6, volume_effect, 0) AS volume_effect,
    if(abs(price_effect) > 1e-6, price_effect, 0) AS price_effect
)
FROM (
    SELECT
        province, city,
        coalesce(sum(s0), 0) AS sales_2019,
        coalesce(sum(s1), 0) AS sales_2020,
        sum((u1 - u0) * s0 / u0) AS volume_effect,
        sum(s1 - u1 * s0 / u0) AS price_effect,
        coalesce(sum(s1) FILTER (s0 IS NULL), 0) AS new_sales,
        coalesce(sum(s0) FILTER (s1 IS NULL), 0) AS lost_sales
    FROM packs
    GROUP BY ALL
)
