-- uses: adjusted_delivery, pack_daily_dose
SELECT
    channel, mkt, date, p.province_en AS province, p.city_en AS city, d.atc3, c.category,
    molecule_desc, prod_desc, pck_desc, d.pack_id, corp_desc,
    unnest(['Sales', 'Units', 'DosageUnits', 'PDot']) AS measurement,
    unnest([sales, units, dosage_units, dosage_units / nullif(dly_dosage, 0)]) AS value
FROM adjusted_delivery d
LEFT JOIN pack_daily_dose o ON d.pack_id IS NOT DISTINCT FROM o.pack_id
LEFT JOIN (SELECT * FROM delivery_labels WHERE coalesce(atc3, category) IS NOT NULL) c
  ON d.atc3 IS NOT DISTINCT FROM c.atc3
LEFT JOIN (SELECT * FROM delivery_labels WHERE coalesce(province, city, province_en, city_en) IS NOT NULL) p
  ON [d.province, d.city] IS NOT DISTINCT FROM [p.province, p.city]
