-- uses: price_projection, load_pack_master, padded_products
SELECT
    p.packid AS pack_id, 'CHC' AS channel, province, city, quarter AS date, atc3, market AS mkt,
    molecule AS molecule_desc, prd_desc AS prod_desc, pck_desc, corp_desc,
    sum(sales) AS sales,
    sum(units) AS units,
    sum(coalesce(pack_size, 0) * units) AS dosage_units
FROM price_projection p
LEFT JOIN load_pack_master m ON p.packid IS NOT DISTINCT FROM m.packid
LEFT JOIN padded_products n ON p.packid IS NOT DISTINCT FROM n.packid
WHERE NOT EXISTS (SELECT 1 FROM analyst_rules r WHERE r.kind = 'partner_city' AND r.city = p.city)
GROUP BY ALL
