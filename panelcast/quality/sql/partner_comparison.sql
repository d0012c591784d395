-- uses: price_projection, load_partner_results
SELECT *, if(partner_sales > 0, own_sales / partner_sales, NULL) AS ratio
FROM (
    SELECT city, quarter, molecule, sum(sales) AS own_sales
    FROM price_projection
    WHERE quarter IN ('2020Q1', '2020Q2')
    GROUP BY ALL
)
FULL JOIN (
    SELECT city, date AS quarter, molecule_desc AS molecule, coalesce(sum(sales), 0) AS partner_sales
    FROM load_partner_results
    GROUP BY ALL
) USING (city, quarter, molecule)
WHERE city IN (SELECT city FROM analyst_rules WHERE kind = 'partner_city')
