-- uses: site_universe
WITH sites AS (
    SELECT *, sum(est) OVER place AS total, sum(if(in_panel, est, 0)) OVER place AS sampled
    FROM site_universe
    WHERE pchc IS NOT NULL AND city IS NOT NULL AND isfinite(est) AND est > 0
    WINDOW place AS (PARTITION BY province, city)
)
SELECT
    pchc, province, city, district, est,
    count(*) OVER earlier + 1 AS pick_no,
    (sampled + coalesce(sum(est) OVER earlier, 0)) / total AS coverage_before,
    coverage_before + est / total AS coverage_after
FROM sites
WHERE NOT in_panel
WINDOW earlier AS (
    PARTITION BY province, city ORDER BY est DESC, pchc ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY coverage_before < 0.25
