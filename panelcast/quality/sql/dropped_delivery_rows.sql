-- uses: corrected_totals, city_delivery
SELECT *, CASE WHEN sales <= 0 THEN 'sales' WHEN units <= 0 THEN 'units' ELSE 'dosage_units' END AS missing_measure
FROM (SELECT * FROM corrected_totals EXCEPT SELECT * FROM city_delivery)
