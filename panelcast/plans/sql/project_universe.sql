-- uses: donor_rows, donor_slope_cap, project_sample_cities
SELECT * FROM (
    SELECT
        left(quarter, 4) AS year, quarter, province, city, market, atc3, molecule, packid,
        sales * least(slope, (SELECT cap FROM donor_slope_cap)) AS sales,
        1 AS flag
    FROM donor_rows r
    ANTI JOIN project_sample_cities s ON r.city IS NOT DISTINCT FROM s.city
)
WHERE sales > 0
UNION ALL BY NAME
SELECT * FROM project_sample_cities
