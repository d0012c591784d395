-- uses: projection_frame
SELECT
    quarter, segment, market, packid,
    count(*) AS frame_rows,
    count(sales) AS observed_rows,
    avg(est) AS mean_est,
    avg(sales) AS mean_sales,
    avg(sales) / nullif(avg(est), 0) AS slope,
    0::DOUBLE AS intercept
FROM projection_frame
WHERE calibration
GROUP BY quarter, segment, market, packid
