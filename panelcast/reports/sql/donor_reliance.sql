-- uses: nearest_donors, donor_market, donor_slope_cap, project_sample_cities
WITH served AS (
    SELECT
        d.province, d.city, d.tier,
        sum(d.sales) AS donor_sales,
        sum(greatest(d.sales * least(n.slope, (SELECT cap FROM donor_slope_cap)), 0)) AS target_sales
    FROM nearest_donors n
    ANTI JOIN project_sample_cities s ON n.city IS NOT DISTINCT FROM s.city
    JOIN donor_market d
      ON n.tier = d.tier AND [n.donor_province, n.donor_city] IS NOT DISTINCT FROM [d.province, d.city]
    GROUP BY d.province, d.city, d.tier, n.province, n.city
)
SELECT
    province, city, tier,
    count(*) AS cities,
    any_value(donor_sales) AS panel_sales,
    sum(target_sales) AS projected_sales,
    if(panel_sales > 0, projected_sales / panel_sales, NULL) AS leverage
FROM served
GROUP BY province, city, tier
