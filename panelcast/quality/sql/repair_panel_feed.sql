-- uses: mended_feed
SELECT row_no, column_name, old_value, new_value
FROM panel_feed UNPIVOT INCLUDE NULLS (
    old_value FOR column_name IN (year, quarter, packid, market, molecule, pchc, province, city, district)
) AS received
JOIN mended_feed UNPIVOT (
    new_value FOR column_name IN (year, quarter, packid, market, molecule, pchc, province, city, district)
) AS mended USING (row_no, column_name)
WHERE old_value IS DISTINCT FROM new_value
