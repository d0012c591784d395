-- uses: city_delivery
SELECT
    *,
    sales / sum(sales) OVER (PARTITION BY province, city, date) AS market_share,
    (rank() OVER (PARTITION BY province, city, date ORDER BY round(sales, 4) DESC))::INTEGER AS sales_rank
FROM (SELECT province, city, date, prod_desc, sum(sales) AS sales FROM city_delivery GROUP BY ALL)
QUALIFY sales_rank <= 10
