-- uses: site_universe, keyed_segments
SELECT pchc, province, city, district, est, segment, calibration
FROM (
    SELECT *, coalesce(city IN (SELECT city FROM analyst_rules WHERE kind = 'calibration_city'), false) AS calibration
    FROM site_universe
)
JOIN keyed_segments ON if(calibration, city || coalesce(district, 'NA'), city) IS NOT DISTINCT FROM segment_key
