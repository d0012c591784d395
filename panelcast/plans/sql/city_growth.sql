-- uses: rated_panel
SELECT *, if(sales_2019 <> 0 AND sales_2020 / sales_2019 BETWEEN 0.1 AND 10, sales_2020 / sales_2019, 1) AS growth
FROM (
    SELECT
        qtr, province, city, market, atc3, molecule,
        coalesce(sum(sales) FILTER (year = '2019'), 0) AS sales_2019,
        coalesce(sum(sales) FILTER (year = '2020'), 0) AS sales_2020
    FROM rated_panel
    WHERE cnt_min >= 2
    GROUP BY ALL
)
