-- uses: city_delivery
SELECT
    nullif(province, '') AS province,
    count(*) AS row_count,
    count(DISTINCT nullif(city, '')) AS cities,
    count(DISTINCT nullif(pack_id, '')) AS packs,
    sum(sales) AS sales,
    sum(units) AS units,
    sum(dosage_units) AS dosage_units
FROM city_delivery
GROUP BY 1
