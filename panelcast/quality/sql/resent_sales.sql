-- uses: market_lines, validate_panel_feed
SELECT *, if(sales > 0, resent_sales / sales, NULL) AS resent_share
FROM (
    SELECT
        quarter, province, city,
        count(*) AS line_count,
        count(failed_check) AS resent_lines,
        coalesce(sum(sales), 0) AS sales,
        coalesce(sum(sales) FILTER (failed_check = 'resent'), 0) AS resent_sales
    FROM market_lines l
    LEFT JOIN validate_panel_feed v ON l.row_no = v.row_no AND failed_check = 'resent'
    GROUP BY ALL
)
WHERE resent_lines > 0
