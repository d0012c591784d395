-- Target cities and the nation, each row with the adjustments that match it, in order of priority.
-- uses: city_delivery, national_rollup
SELECT
    d.*,
    (
        SELECT list({'rule_no': r.rule_no, 'factor': r.factor} ORDER BY r.rule_no)
        FROM analyst_rules r
        WHERE r.kind = 'adjust' AND NOT isnan(r.factor)
          AND (r.city IS NULL OR r.city = d.city)
          AND (r.pack_id IS NULL OR r.pack_id = d.pack_id)
          AND (r.prod_desc IS NULL OR r.prod_desc = d.prod_desc)
    ) AS matches
FROM (
    SELECT
        * EXCLUDE (sales, units, dosage_units),
        sum(sales) AS sales,
        sum(units) AS units,
        sum(dosage_units) AS dosage_units
    FROM (
        SELECT * FROM national_rollup
        UNION ALL BY NAME
        SELECT * FROM city_delivery WHERE city IN (SELECT city FROM analyst_rules WHERE kind = 'target_city')
    )
    GROUP BY ALL
) d
