-- uses: adjusted_delivery, dashboard_full, dashboard_latest_quarter
SELECT
    output_name, nullif(date, '') AS date, nullif(coalesce(measure, measurement), '') AS measurement,
    count(*) AS row_count,
    count(*) - count(value) AS missing_values,
    count(DISTINCT nullif(pack_id, '')) AS packs,
    sum(length(concat(
        channel, mkt, date, province, city, atc3, category, molecule_desc, prod_desc, pck_desc, pack_id, corp_desc,
        measurement
    )))::BIGINT AS text_chars,
    coalesce(sum(value), 0) AS total
FROM (
    SELECT
        'adjusted_delivery' AS output_name, *,
        unnest(['Sales', 'Units', 'DosageUnits']) AS measure, unnest([sales, units, dosage_units]) AS value
    FROM adjusted_delivery
    UNION ALL BY NAME
    SELECT 'dashboard_full' AS output_name, * FROM dashboard_full
    UNION ALL BY NAME
    SELECT 'dashboard_latest_quarter' AS output_name, * FROM dashboard_latest_quarter
)
GROUP BY 1, 2, 3
