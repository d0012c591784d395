-- uses: load_site_register
WITH tiers AS (
    SELECT DISTINCT
        city,
        coalesce(
            if(isnan(city_tier), NULL, city_tier),
            arg_min(city_tier, row_no) FILTER (NOT isnan(city_tier)) OVER (PARTITION BY city),
            5
        ) AS listed_tier
    FROM city_tiers
)
SELECT province, s.city, coalesce(listed_tier, 1) AS tier, count(*) AS sites, sum(pop) AS pop, sum(est) AS est
FROM load_site_register s
LEFT JOIN tiers t ON s.city IS NOT DISTINCT FROM t.city
WHERE est IS NOT NULL AND pop IS NOT NULL
GROUP BY ALL
