-- uses: site_name_mapping
WITH matches AS (
    SELECT f.row_no, m.pchc, coalesce(f.district = m.district, false) AS same_district
    FROM panel_feed f
    LEFT JOIN site_name_mapping m
      ON f.city = m.city
     AND regexp_replace(f.hospital, '[ \t\x{3000}]', '', 'g') = regexp_replace(m.hospital, '[ \t\x{3000}]', '', 'g')
     AND regexp_matches(m.hospital, '[^ \t\x{3000}]')
    WHERE f.pchc IS NULL
    QUALIFY same_district = max(same_district) OVER (PARTITION BY f.row_no)
)
SELECT row_no, count(DISTINCT pchc) AS candidates, if(count(DISTINCT pchc) = 1, min(pchc), NULL) AS pchc
FROM matches
GROUP BY row_no
