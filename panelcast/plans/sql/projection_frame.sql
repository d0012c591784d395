-- Every segmented site with every pack of its city and every quarter, and its observed sales if any.
-- uses: site_segments, site_quarter_sales
SELECT f.*, o.sales
FROM (
    SELECT s.*, p.market, p.atc3, p.molecule, p.packid, q.year, q.quarter
    FROM site_segments s
    JOIN (SELECT DISTINCT city, market, atc3, molecule, packid FROM site_quarter_sales) p
      ON s.city IS NOT DISTINCT FROM p.city
    JOIN (SELECT DISTINCT market, year, quarter FROM site_quarter_sales) q ON p.market = q.market
) f
LEFT JOIN site_quarter_sales o
  ON [f.quarter, f.province, f.city, f.district, f.pchc, f.market, f.atc3, f.molecule, f.packid]
     IS NOT DISTINCT FROM [o.quarter, o.province, o.city, o.district, o.pchc, o.market, o.atc3, o.molecule, o.packid]
