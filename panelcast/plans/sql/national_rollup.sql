-- uses: city_delivery
SELECT
    pack_id, channel, 'National' AS province, 'National' AS city, date, atc3, mkt,
    molecule_desc, prod_desc, pck_desc, corp_desc,
    sum(sales) AS sales,
    sum(units) AS units,
    sum(dosage_units) AS dosage_units
FROM city_delivery
GROUP BY ALL
