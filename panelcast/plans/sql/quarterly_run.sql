-- uses: normalize_panel, feed_qc_report, impute_panel, project_sample_cities, project_universe, price_projection
-- uses: city_delivery, adjusted_delivery, dashboard_full, dashboard_latest_quarter
SELECT output_name, row_count, coalesce(sales, 0) AS total_sales
FROM (
    SELECT 'normalize_panel' AS output_name, count(*) AS row_count, sum(sales) AS sales FROM normalize_panel
    UNION ALL SELECT 'feed_qc_report', count(*), sum(sales) FROM feed_qc_report
    UNION ALL SELECT 'impute_panel', count(*), sum(sales) FROM impute_panel
    UNION ALL SELECT 'project_sample_cities', count(*), sum(sales) FROM project_sample_cities
    UNION ALL SELECT 'project_universe', count(*), sum(sales) FROM project_universe
    UNION ALL SELECT 'price_projection', count(*), sum(sales) FROM price_projection
    UNION ALL SELECT 'city_delivery', count(*), sum(sales) FROM city_delivery
    UNION ALL SELECT 'adjusted_delivery', count(*), sum(sales) FROM adjusted_delivery
    UNION ALL SELECT 'dashboard_full', count(*), sum(value) FILTER (measurement = 'Sales') FROM dashboard_full
    UNION ALL SELECT 'dashboard_latest_quarter', count(*), sum(value) FILTER (measurement = 'Sales')
    FROM dashboard_latest_quarter
)
