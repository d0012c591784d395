-- uses: predicted_frame
SELECT
    pchc, quarter, province, city, district,
    coalesce(sum(sales), 0) AS observed_sales,
    coalesce(sum(prediction) FILTER (sales IS NULL), 0) AS estimated_sales,
    sum(coalesce(sales, prediction)) AS sales
FROM predicted_frame
WHERE coalesce(sales, prediction) > 0
GROUP BY ALL
