-- uses: adjusted_delivery, dose_chart
SELECT pack_id, dly_dosage
FROM adjusted_delivery
JOIN dose_chart ON chart_name = trim(
    regexp_replace(coalesce(prod_desc, 'NA') || ' ' || coalesce(pck_desc, 'NA'), '[ \t\n\v\f\r]+', ' ', 'g'), ' '
)
UNION
SELECT pack_id, dly_dosage FROM daily_doses WHERE sheet <> 'chart' AND NOT isnan(dly_dosage)
