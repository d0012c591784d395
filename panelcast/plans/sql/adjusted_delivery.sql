-- uses: unadjusted_delivery
SELECT * EXCLUDE (matches) REPLACE (
    sales * coalesce(matches[1].factor, 1) AS sales,
    units * coalesce(matches[1].factor, 1) AS units,
    dosage_units * coalesce(matches[1].factor, 1) AS dosage_units
)
FROM unadjusted_delivery
