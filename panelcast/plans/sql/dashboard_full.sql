-- uses: dashboard_measures, history_extrapolation
SELECT * REPLACE (round_even(round(if(isnan(value), NULL, value), 6), 0) AS value)
FROM (
    SELECT * FROM dashboard_measures
    UNION ALL BY NAME
    SELECT * FROM dashboard_history WHERE date = '2019'
    UNION ALL BY NAME
    SELECT * FROM history_extrapolation
)
