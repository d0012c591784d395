-- uses: load_pack_master
WITH sold AS (
    SELECT DISTINCT pchc, molecule, packid, EXISTS (FROM load_pack_master m WHERE m.packid = f.packid) AS listed
    FROM panel_feed f
    WHERE packid IS NOT NULL
),
best AS (
    SELECT u.packid, l.packid AS suggested_packid, count(DISTINCT pchc) AS shared_sites
    FROM sold u
    JOIN sold l USING (pchc, molecule)
    WHERE l.listed AND NOT u.listed
    GROUP BY u.packid, l.packid
    QUALIFY shared_sites = max(shared_sites) OVER (PARTITION BY u.packid)
)
SELECT c.packid, suggested_packid, sites, shared_sites
FROM (SELECT packid, count(DISTINCT pchc) AS sites FROM sold WHERE NOT listed GROUP BY packid) c
LEFT JOIN best ON best.packid = c.packid AND shared_sites > sites / 2
