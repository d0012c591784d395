-- uses: donor_rows
SELECT count(*) AS slope_count, quantile_cont(slope, 0.9) AS cap, min(slope) AS min_slope, max(slope) AS max_slope
FROM donor_rows
