-- uses: predicted_frame
WITH pairs AS (
    SELECT [quarter, segment, market, packid] AS group_key, round(sales, 6) AS y, prediction AS x
    FROM predicted_frame
    WHERE calibration AND sales IS NOT NULL AND prediction IS NOT NULL
),
ranked AS (
    SELECT
        group_key,
        rank() OVER (PARTITION BY group_key ORDER BY x) + (count(*) OVER (PARTITION BY group_key, x) - 1) / 2 AS rank_x,
        rank() OVER (PARTITION BY group_key ORDER BY y) + (count(*) OVER (PARTITION BY group_key, y) - 1) / 2 AS rank_y
    FROM pairs
),
correlations AS (
    SELECT
        group_key,
        count(*) AS pairs,
        if(isnan(corr(rank_x, rank_y)), NULL, round(corr(rank_x, rank_y), 9)) AS spearman
    FROM ranked
    GROUP BY group_key
)
SELECT
    quarter, segment, market, packid,
    coalesce(c.pairs, 0) AS pairs,
    spearman AS spearman_observed,
    if(c.pairs = frame_rows, spearman, NULL) AS spearman_cor
FROM (
    SELECT quarter, segment, market, packid, count(*) AS frame_rows FROM predicted_frame WHERE calibration GROUP BY ALL
)
LEFT JOIN correlations c ON group_key IS NOT DISTINCT FROM [quarter, segment, market, packid]
