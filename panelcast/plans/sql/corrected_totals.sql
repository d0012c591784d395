-- Own and partner figures after the analysts' corrections.
-- uses: delivery_base, load_partner_results
WITH pooled AS (
    SELECT * REPLACE (
        CASE left(pack_id, 5)
            WHEN '47775' THEN '58906' || substr(pack_id, 6, 2)
            WHEN '06470' THEN '64895' || substr(pack_id, 6, 2)
            ELSE pack_id
        END AS pack_id
    )
    FROM (SELECT * FROM delivery_base UNION ALL BY NAME SELECT * FROM load_partner_results)
),
owners AS (SELECT DISTINCT ON (prod_desc) * FROM analyst_rules WHERE kind = 'product_corp' ORDER BY rule_no),
renames AS (SELECT DISTINCT ON (corp_desc) * FROM analyst_rules WHERE kind = 'corp_rename' ORDER BY rule_no),
fixed_prices AS (
    SELECT DISTINCT ON (city, pack_id)
        city, pack_id, if(isnan(price), NULL, price) AS price, if(isnan(pack_size), NULL, pack_size) AS pack_size
    FROM analyst_rules
    WHERE kind = 'reprice' AND city IS NOT NULL AND pack_id IS NOT NULL
    ORDER BY rule_no
),
owned AS (
    SELECT p.* REPLACE (
        CASE WHEN p.prod_desc IS NULL THEN NULL WHEN r.rule_no IS NULL THEN p.corp_desc ELSE r.new_corp END AS corp_desc
    )
    FROM pooled p
    LEFT JOIN owners r ON p.prod_desc = r.prod_desc
),
renamed AS (
    SELECT
        p.* REPLACE (if(r.rule_no IS NULL, p.corp_desc, r.new_corp) AS corp_desc),
        EXISTS (SELECT 1 FROM fixed_prices f WHERE (f.city = p.city AND f.pack_id = p.pack_id) IS NOT false) AS repriced
    FROM owned p
    LEFT JOIN renames r ON p.corp_desc = r.corp_desc
),
corrected AS (
    SELECT p.* EXCLUDE (repriced) REPLACE (
        if(repriced, sales / nullif(f.price, 0), units) AS units,
        if(repriced, sales / nullif(f.price, 0) * f.pack_size, dosage_units) AS dosage_units
    )
    FROM renamed p
    LEFT JOIN fixed_prices f ON p.city = f.city AND p.pack_id = f.pack_id
)
SELECT
    * EXCLUDE (sales, units, dosage_units),
    coalesce(sum(sales), 0) AS sales,
    coalesce(sum(units), 0) AS units,
    coalesce(sum(dosage_units), 0) AS dosage_units
FROM corrected
GROUP BY ALL
