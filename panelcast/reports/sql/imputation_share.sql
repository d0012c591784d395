-- uses: impute_panel
SELECT *, if(sales > 0, imputed_sales / sales, NULL) AS imputed_share
FROM (
    SELECT
        year, quarter, province, city, molecule,
        count(*) AS row_count,
        count(*) FILTER (flag1 = 1) AS imputed_rows,
        count(DISTINCT pchc) FILTER (flag1 = 1) AS imputed_sites,
        sum(sales) AS sales,
        coalesce(sum(sales) FILTER (flag1 = 1), 0) AS imputed_sales
    FROM impute_panel
    GROUP BY ALL
)
