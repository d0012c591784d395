-- uses: site_universe
SELECT *, if(est > 0, sample_est / est, NULL) AS coverage
FROM (
    SELECT
        CASE grouping(province, city) WHEN 0 THEN 'city' WHEN 1 THEN 'province' ELSE 'national' END AS level,
        province,
        city,
        count(*) AS sites,
        count(*) FILTER (in_panel) AS sample_sites,
        coalesce(sum(est), 0) AS est,
        coalesce(sum(est) FILTER (in_panel), 0) AS sample_est
    FROM site_universe
    WHERE pchc IS NOT NULL
    GROUP BY ROLLUP (province, city)
)
