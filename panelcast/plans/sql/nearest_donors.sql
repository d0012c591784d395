-- uses: city_universe, donor_market
SELECT
    t.province, t.city, t.tier, t.est,
    d.province AS donor_province, d.city AS donor_city, d.est AS donor_est,
    abs(t.est - d.est) AS est_gap,
    if(d.est = 0, 1, t.est / d.est) AS slope
FROM city_universe t
JOIN (SELECT DISTINCT province, city, tier, est FROM donor_market) d ON t.tier = d.tier
QUALIFY est_gap = min(est_gap) OVER (PARTITION BY t.province, t.city, t.tier)
