-- Every city with every row of its nearest donors.
-- uses: nearest_donors, donor_market
SELECT n.province, n.city, n.slope, d.quarter, d.market, d.atc3, d.molecule, d.packid, d.sales
FROM nearest_donors n
JOIN donor_market d ON n.tier = d.tier AND [n.donor_province, n.donor_city] IS NOT DISTINCT FROM [d.province, d.city]
