-- uses: donor_market
WITH donors AS (SELECT province, city, tier, est, sum(sales) AS sales FROM donor_market GROUP BY ALL),
stand_ins AS (
    SELECT d.province, d.city, d.tier, d.sales AS actual_sales, o.sales * if(o.est = 0, 1, d.est / o.est) AS predicted
    FROM donors d
    LEFT JOIN donors o ON d.tier = o.tier AND [d.province, d.city] IS DISTINCT FROM [o.province, o.city]
    QUALIFY rank() OVER (PARTITION BY d.province, d.city, d.tier ORDER BY abs(d.est - o.est)) = 1
)
SELECT
    province, city, tier, actual_sales,
    count(predicted) AS stand_ins,
    sum(predicted) AS predicted_sales,
    if(actual_sales > 0, sum(predicted) / actual_sales, NULL) AS ratio
FROM stand_ins
GROUP BY province, city, tier, actual_sales
