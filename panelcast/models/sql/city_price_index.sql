-- uses: price_levels
WITH RECURSIVE steps AS (
    SELECT packid, province, city, ln(price) AS y, 0::DOUBLE AS effect, 0 AS step
    FROM price_levels
    WHERE level = 1 AND packid IS NOT NULL AND city IS NOT NULL
    UNION ALL
    SELECT * REPLACE (
        avg(y - effect) OVER (PARTITION BY if(step % 2 = 0, [packid], [province, city])) AS effect,
        step + 1 AS step
    )
    FROM steps
    WHERE step < 30
)
SELECT province, city, count(*) AS cells, exp(any_value(effect)) AS price_index FROM steps WHERE step = 30 GROUP BY ALL
