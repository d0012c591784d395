-- uses: dashboard_measures
WITH figures AS (SELECT * FROM dashboard_measures WHERE date IN ('2020Q1', '2020Q2'))
SELECT h.* REPLACE (if(isnan(h.value), NULL, h.value) AS value), 'history' AS origin
FROM dashboard_history h
ANTI JOIN figures f
  ON [h.channel, h.mkt, h.date, h.province, h.city, h.pack_id, h.measurement]
     IS NOT DISTINCT FROM [f.channel, f.mkt, f.date, f.province, f.city, f.pack_id, f.measurement]
UNION ALL BY NAME
SELECT *, 'batch' AS origin FROM figures
