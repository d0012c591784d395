-- uses: impute_panel
WITH monthly AS (
    SELECT province, city, molecule, date, sum(sales) AS sales
    FROM impute_panel
    WHERE regexp_full_match(date, '[0-9]{4}(0[1-9]|1[0-2])')
    GROUP BY ALL
)
SELECT
    m.*,
    sum(e.sales) FILTER (left(e.date, 4) = left(m.date, 4)) AS ytd_sales,
    sum(e.sales) AS mat_sales,
    count(*)::INTEGER AS mat_months
FROM monthly m
JOIN monthly e
  ON [m.province, m.city, m.molecule] IS NOT DISTINCT FROM [e.province, e.city, e.molecule]
 AND try_cast(m.date AS INTEGER) - try_cast(e.date AS INTEGER) BETWEEN 0 AND 99
GROUP BY m.province, m.city, m.molecule, m.date, m.sales
