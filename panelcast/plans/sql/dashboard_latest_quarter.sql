-- uses: dashboard_measures, history_extrapolation
SELECT * REPLACE (round_even(round(if(isnan(value), NULL, value), 6), 0) AS value)
FROM (
    SELECT * FROM dashboard_measures WHERE date = '2020Q2'
    UNION ALL BY NAME
    SELECT * FROM dashboard_history
    UNION ALL BY NAME
    SELECT * FROM history_extrapolation
)
