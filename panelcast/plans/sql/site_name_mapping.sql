SELECT province, city, district, name AS hospital, code AS pchc, bool_or(official) AS official
FROM (
    SELECT province, city, district, hospital AS name, arg_min(pchc, row_no) AS code, true AS official
    FROM site_register
    WHERE pchc IS NOT NULL AND hospital IS NOT NULL
    GROUP BY ALL
    UNION ALL
    SELECT province, city, district, hospital_alias, arg_min(pchc, row_no), false
    FROM site_register
    WHERE pchc IS NOT NULL AND hospital_alias IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
