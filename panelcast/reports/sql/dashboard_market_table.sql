-- uses: dashboard_full
WITH sums AS (
    SELECT
        channel, mkt, province, city, measurement,
        CASE grouping(category, molecule_desc, prod_desc)
            WHEN 7 THEN 'market' WHEN 3 THEN 'category' WHEN 1 THEN 'molecule' ELSE 'product'
        END AS level,
        category, molecule_desc, prod_desc,
        sum(value) FILTER (date = '2019') AS value_2019,
        sum(value) FILTER (date = '2020Q1') AS value_q1,
        sum(value) FILTER (date = '2020Q2') AS value_q2
    FROM dashboard_full
    WHERE date IN ('2019', '2020Q1', '2020Q2')
    GROUP BY channel, mkt, province, city, measurement, ROLLUP (category, molecule_desc, prod_desc)
)
SELECT
    s.*,
    if(m.value_q1 > 0, s.value_q1 / m.value_q1, NULL) AS share_q1,
    if(m.value_q2 > 0, s.value_q2 / m.value_q2, NULL) AS share_q2,
    if(s.value_q1 > 0, s.value_q2 / s.value_q1, NULL) AS growth
FROM sums s
JOIN sums m
  ON [s.channel, s.mkt, s.province, s.city, s.measurement]
     IS NOT DISTINCT FROM [m.channel, m.mkt, m.province, m.city, m.measurement]
WHERE m.level = 'market'
