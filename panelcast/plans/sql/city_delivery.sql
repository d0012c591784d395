-- uses: corrected_totals
SELECT * FROM corrected_totals WHERE sales > 0 AND units > 0 AND dosage_units > 0
