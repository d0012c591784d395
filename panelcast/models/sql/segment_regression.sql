-- uses: site_quarter_sales, site_segments
WITH fitted AS (
    SELECT
        quarter, segment, market, packid, est, sales,
        regr_slope(sales, est) OVER peers AS b,
        regr_intercept(sales, est) OVER peers AS a
    FROM site_quarter_sales q
    JOIN site_segments s
      ON [q.pchc, q.province, q.city, q.district] IS NOT DISTINCT FROM [s.pchc, s.province, s.city, s.district]
    WHERE est IS NOT NULL
    WINDOW peers AS (PARTITION BY quarter, segment, market, packid)
)
SELECT * REPLACE (
    if(abs(slope) > 1e-9, slope, 0) AS slope,
    if(abs(intercept) > 1e-3, intercept, 0) AS intercept,
    if(rmse > 1e-3, rmse, 0) AS rmse
)
FROM (
    SELECT
        quarter, segment, market, packid,
        count(*) AS points,
        any_value(b) AS slope,
        any_value(a) AS intercept,
        sqrt(avg(pow(sales - a - b * est, 2))) AS rmse
    FROM fitted
    GROUP BY ALL
    HAVING count(DISTINCT est) >= 3
)
