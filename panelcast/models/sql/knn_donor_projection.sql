-- uses: city_universe, donor_market
WITH donors AS (SELECT DISTINCT province, city, tier, est, pop FROM donor_market WHERE est > 0 AND pop > 0),
targets AS (SELECT province, city, tier, est, pop FROM city_universe WHERE est > 0 AND pop > 0 EXCEPT FROM donors),
pairs AS (
    SELECT
        t.*,
        [d.province, d.city] AS donor,
        least(count(*) OVER target, 3)::INTEGER AS neighbours
    FROM targets t
    JOIN donors d ON t.tier = d.tier
    WINDOW target AS (PARTITION BY t.province, t.city, t.tier)
    QUALIFY row_number() OVER (
        target ORDER BY pow(ln(t.est) - ln(d.est), 2) + pow(ln(t.pop) - ln(d.pop), 2), d.province, d.city
    ) <= 3
)
SELECT p.province, p.city, p.tier, quarter, molecule, neighbours, sum(p.est * m.sales / m.est / neighbours) AS sales
FROM pairs p
JOIN donor_market m ON p.tier = m.tier AND donor IS NOT DISTINCT FROM [m.province, m.city]
GROUP BY ALL
