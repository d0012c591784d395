-- uses: site_quarter_sales, site_universe
SELECT
    q.pchc, q.province, q.city, q.district,
    s.province AS site_province, s.city AS site_city, s.district AS site_district,
    count(DISTINCT quarter) AS quarters,
    sum(sales) AS sales
FROM site_quarter_sales q
JOIN site_universe s ON q.pchc IS NOT DISTINCT FROM s.pchc
WHERE [q.province, q.city, q.district] IS DISTINCT FROM [s.province, s.city, s.district]
GROUP BY ALL
