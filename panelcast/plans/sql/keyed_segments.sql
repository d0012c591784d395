-- The segment table under the keys that sites are matched on.
SELECT
    if(city IN (SELECT city FROM analyst_rules WHERE kind = 'calibration_city'), city || coalesce(district, 'NA'), city)
        AS segment_key,
    seg_up AS segment
FROM city_segments
