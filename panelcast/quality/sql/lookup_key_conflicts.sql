-- uses: padded_products, load_pack_master, keyed_segments
SELECT lookup, lookup_key, province, count(*) AS entries
FROM (
    SELECT 'place' AS lookup, city AS lookup_key, province
    FROM delivery_labels
    WHERE coalesce(province, city, province_en, city_en) IS NOT NULL
    UNION ALL SELECT 'product', packid, NULL FROM padded_products
    UNION ALL SELECT 'pack', packid, NULL FROM load_pack_master
    UNION ALL SELECT 'tier', city, NULL
    FROM (SELECT DISTINCT city, city_tier FROM city_tiers WHERE NOT isnan(city_tier))
    UNION ALL SELECT 'segment', segment_key, NULL FROM keyed_segments
    UNION ALL SELECT 'category', atc3, NULL FROM delivery_labels WHERE coalesce(atc3, category) IS NOT NULL
)
GROUP BY ALL
HAVING count(*) > 1
