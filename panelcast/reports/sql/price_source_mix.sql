-- uses: quoted_projection
SELECT *, sales / sum(sales) OVER (PARTITION BY quarter, province, flag) AS sales_share
FROM (
    SELECT quarter, province, flag, level, count(*) AS row_count, sum(sales) AS sales
    FROM quoted_projection
    GROUP BY ALL
)
