-- Panel rows with the month counts of their site and quarter.
-- uses: normalize_panel, panel_continuity
SELECT p.*, c.qtr, substr(p.date, 5, 2) AS month, c.cnt_min, c.cnt_max
FROM normalize_panel p
JOIN panel_continuity c
  ON [p.province, p.city, p.district, p.pchc, p.market, substr(p.quarter, 5, 2)]
     IS NOT DISTINCT FROM [c.province, c.city, c.district, c.pchc, c.market, c.qtr]
