-- uses: site_universe
WITH RECURSIVE sites AS (
    SELECT *, CASE WHEN est < 1000 THEN 'small' WHEN est < 3000 THEN 'medium' ELSE 'large' END AS band
    FROM site_universe
    WHERE pchc IS NOT NULL AND province IS NOT NULL AND est > 0
),
sampled AS (
    SELECT
        pchc, province, band, est,
        sum(est) OVER (PARTITION BY province) AS province_target,
        sum(est) OVER (PARTITION BY band) AS band_target
    FROM sites
    WHERE province IN (SELECT province FROM sites WHERE in_panel) AND band IN (SELECT band FROM sites WHERE in_panel)
    QUALIFY in_panel
),
steps AS (
    SELECT *, 1::DOUBLE AS weight, 0 AS step FROM sampled
    UNION ALL
    SELECT * REPLACE (
        weight * if(step % 2 = 0, province_target, band_target)
            / sum(weight * est) OVER (PARTITION BY if(step % 2 = 0, province, band)) AS weight,
        step + 1 AS step
    )
    FROM steps
    WHERE step < 40
)
SELECT pchc, province, band, est, weight FROM steps WHERE step = 40
