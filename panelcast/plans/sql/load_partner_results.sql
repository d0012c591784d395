SELECT * REPLACE (
    if(length(pack_id) < 7, lpad(pack_id, 7, '0'), pack_id) AS pack_id,
    if(isnan(sales), NULL, sales) AS sales,
    if(isnan(units), NULL, units) AS units,
    if(isnan(dosage_units), NULL, dosage_units) AS dosage_units
)
FROM partner_results
WHERE channel = 'CHC' AND mkt = 'OAD' AND date IN ('2020Q1', '2020Q2')
  AND molecule_desc IN (SELECT upper(molecule) FROM market_molecules WHERE molecule_cn IS NOT NULL)
