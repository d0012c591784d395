-- Every projected row with the finest price that applies to it, and that price's level (0 if none).
-- uses: project_universe, price_levels
WITH wanted AS MATERIALIZED (
    SELECT *, [
        packid,
        if(n IN (2, 4, 6), year, NULL),
        if(n IN (1, 3, 5), quarter, NULL),
        if(n <= 4, province, NULL),
        if(n <= 2, city, NULL)
    ] AS price_key
    FROM (SELECT DISTINCT packid, year, quarter, province, city, unnest([1, 2, 3, 4, 5, 6]) AS n FROM project_universe)
),
quotes AS (
    SELECT w.packid, w.year, w.quarter, w.province, w.city, min(level) AS level, arg_min(price, level) AS price
    FROM wanted w
    JOIN price_levels p
      ON n = level AND price_key IS NOT DISTINCT FROM [p.packid, p.year, p.quarter, p.province, p.city]
    GROUP BY ALL
)
SELECT u.*, coalesce(q.level, 0) AS level, q.price
FROM project_universe u
LEFT JOIN quotes q
  ON [u.packid, u.year, u.quarter, u.province, u.city]
     IS NOT DISTINCT FROM [q.packid, q.year, q.quarter, q.province, q.city]
