-- uses: normalize_panel, padded_products, load_pack_master, price_levels
SELECT * FROM (
    SELECT
        *,
        EXISTS (FROM padded_products n WHERE n.packid IS NOT DISTINCT FROM s.packid AND prd_desc IS NOT NULL)
            AS has_product,
        EXISTS (FROM load_pack_master m WHERE m.packid IS NOT DISTINCT FROM s.packid AND pack_size > 0) AS has_size,
        EXISTS (FROM load_pack_master m WHERE m.packid IS NOT DISTINCT FROM s.packid AND corp_desc IS NOT NULL)
            AS has_corp,
        EXISTS (FROM price_levels p WHERE p.packid IS NOT DISTINCT FROM s.packid) AS has_price
    FROM (
        SELECT packid, count(DISTINCT pchc) AS sites, sum(sales) AS sales
        FROM normalize_panel
        WHERE year IN ('2019', '2020')
        GROUP BY packid
    ) s
)
WHERE NOT (has_product AND has_size AND has_corp AND has_price)
