-- The chart's doses by product and pack text.
SELECT regexp_replace(prod_name, ' [^ \t\n\v\f\r]*$', '') AS chart_name, dly_dosage
FROM daily_doses
WHERE sheet = 'chart' AND prod_name IS NOT NULL AND NOT isnan(dly_dosage)
