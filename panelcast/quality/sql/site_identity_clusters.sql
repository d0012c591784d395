WITH RECURSIVE names AS (
    SELECT pchc, city, district, unnest([hospital, hospital_alias]) AS name FROM site_register WHERE pchc IS NOT NULL
),
links AS (
    SELECT DISTINCT a.pchc AS here, b.pchc AS there
    FROM names a
    JOIN names b ON a.name = b.name AND a.city = b.city AND a.district IS NOT DISTINCT FROM b.district
),
reachable(pchc, other) AS (
    SELECT DISTINCT pchc, pchc FROM names
    UNION
    SELECT pchc, there FROM reachable JOIN links ON other = here
)
SELECT pchc, min(other) AS cluster_code, count(*) AS cluster_size FROM reachable GROUP BY pchc
