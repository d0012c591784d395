-- uses: normalize_panel, impute_panel, project_universe, price_projection, city_delivery
SELECT quarter, province, city, sum(COLUMNS('_sales$'))
FROM (
    SELECT quarter, province, city, sales AS panel_sales FROM normalize_panel
    UNION ALL BY NAME SELECT quarter, province, city, sales AS imputed_sales FROM impute_panel
    UNION ALL BY NAME SELECT quarter, province, city, sales AS projected_sales FROM project_universe
    UNION ALL BY NAME SELECT quarter, province, city, sales AS priced_sales FROM price_projection
    UNION ALL BY NAME SELECT date AS quarter, province, city, sales AS delivered_sales FROM city_delivery
)
WHERE starts_with(quarter, '2020')
GROUP BY ALL
