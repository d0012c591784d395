-- uses: dashboard_full, dashboard_measures, history_extrapolation
WITH sources AS (
    SELECT
        [channel, mkt, date, province, city, pack_id, measurement] AS cell,
        count(*) FILTER (source = 'measures') AS computed,
        count(*) FILTER (source = 'extrapolated') AS extrapolated,
        count(*) FILTER (source = 'history') AS delivered,
        sum(round_even(round(value, 6), 0)) FILTER (source = 'history' AND NOT isnan(value)) AS delivered_total
    FROM (
        SELECT *, 'measures' AS source FROM dashboard_measures
        UNION ALL BY NAME
        SELECT *, 'extrapolated' AS source FROM history_extrapolation
        UNION ALL BY NAME
        SELECT *, 'history' AS source FROM dashboard_history
    )
    GROUP BY ALL
),
cells AS (
    SELECT
        channel, mkt, date, province, city, pack_id, measurement,
        count(*) AS row_count,
        coalesce(sum(value), 0) AS total,
        bool_or(province IS NULL OR city IS NULL OR category IS NULL) AS unlabelled,
        bool_or(value IS NULL OR value < 0) AS unusable
    FROM dashboard_full
    GROUP BY ALL
)
SELECT channel, mkt, date, province, city, pack_id, measurement, failed_check, row_count, total
FROM (
    SELECT *, unnest([
        if(unlabelled, 'label', NULL),
        if(unusable, 'value', NULL),
        if(computed > 1 OR extrapolated > 1 OR date = '2019' AND delivered > 1, 'repeated', NULL),
        if(computed > 0 AND extrapolated > 0, 'overlap', NULL),
        if(computed > 0 AND delivered > 0 AND total <> coalesce(delivered_total, 0), 'restated', NULL)
    ]) AS failed_check
    FROM cells
    JOIN sources ON cell IS NOT DISTINCT FROM [channel, mkt, date, province, city, pack_id, measurement]
)
WHERE failed_check IS NOT NULL
