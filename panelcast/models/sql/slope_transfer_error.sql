-- uses: predicted_frame
SELECT
    quarter, province, city, segment,
    count(*) AS pairs,
    count(predicted) AS predicted_pairs,
    coalesce(sum(sales) FILTER (predicted IS NOT NULL), 0) AS actual_sales,
    coalesce(sum(predicted), 0) AS predicted_sales,
    coalesce(sum(abs(predicted - sales)), 0) AS abs_error,
    abs_error / nullif(sum(abs(sales)) FILTER (predicted IS NOT NULL), 0) AS error_rate
FROM (SELECT *, if(prediction < 0, 0, prediction) AS predicted FROM predicted_frame)
WHERE sales IS NOT NULL AND NOT calibration
GROUP BY quarter, province, city, segment
