-- Every slope is fitted again for each site that is left out.
-- uses: projection_frame, ratio_parameters
WITH observed AS (
    SELECT quarter, pchc, count(*) OVER (PARTITION BY quarter, segment, market, packid) AS sites
    FROM projection_frame
    WHERE calibration AND sales IS NOT NULL
    GROUP BY quarter, segment, market, packid, pchc
),
left_out AS (
    SELECT quarter, pchc, count(*) AS slopes, count(*) FILTER (sites = 1) AS sole_slopes FROM observed GROUP BY ALL
),
refitted AS (
    SELECT l.*, f.segment, f.market, f.packid,
        avg(f.sales) FILTER (f.pchc IS DISTINCT FROM l.pchc)
        / nullif(avg(f.est) FILTER (f.pchc IS DISTINCT FROM l.pchc), 0) AS slope
    FROM left_out l
    JOIN projection_frame f ON l.quarter = f.quarter AND f.calibration
    GROUP BY ALL
),
targets AS (
    SELECT [quarter, segment, market, packid] AS key, sum(est) AS est
    FROM projection_frame
    WHERE NOT calibration AND sales IS NULL
    GROUP BY key, sign(est)
)
SELECT
    r.quarter, r.pchc, r.slopes, r.sole_slopes,
    sum(greatest(t.est * p.slope, 0)) AS estimated_sales,
    sum(greatest(t.est * r.slope, 0)) AS sales_without,
    sales_without / nullif(estimated_sales, 0) AS ratio
FROM refitted r
JOIN ratio_parameters p
  ON [r.quarter, r.segment, r.market, r.packid] IS NOT DISTINCT FROM [p.quarter, p.segment, p.market, p.packid]
LEFT JOIN targets t ON [r.quarter, r.segment, r.market, r.packid] IS NOT DISTINCT FROM t.key
GROUP BY r.quarter, r.pchc, r.slopes, r.sole_slopes
