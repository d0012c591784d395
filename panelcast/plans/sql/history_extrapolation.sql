SELECT h.* REPLACE ('2020Q2' AS date, h.value * r.factor AS value)
FROM dashboard_history h
JOIN (SELECT DISTINCT ON (city, prod_desc) * FROM analyst_rules WHERE kind = 'extrapolate' ORDER BY rule_no) r
  ON h.city = r.city AND h.prod_desc = r.prod_desc
WHERE h.date = '2020Q1' AND NOT isnan(h.value) AND NOT isnan(r.factor)
