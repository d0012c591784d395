-- uses: site_universe, site_segments, site_quarter_sales, ratio_parameters
SELECT
    * EXCLUDE (entries, named),
    CASE
        WHEN has_segment THEN 'no income'
        WHEN entries IS NULL THEN 'no segment'
        WHEN named = 0 THEN 'blank segment'
        ELSE 'uncalibrated segment'
    END AS reason
FROM (
    SELECT u.*, coalesce(calibrated, false) AS has_segment, coalesce(u.est > 0, false) AS has_income, entries, named
    FROM site_universe u
    SEMI JOIN site_quarter_sales q ON u.city IS NOT DISTINCT FROM q.city
    LEFT JOIN (
        SELECT
            pchc, count(*) AS entries, count(segment) AS named,
            bool_or(EXISTS (
                FROM ratio_parameters p WHERE p.segment IS NOT DISTINCT FROM s.segment AND slope IS NOT NULL
            )) AS calibrated
        FROM site_segments s
        GROUP BY pchc
    ) s ON s.pchc IS NOT DISTINCT FROM u.pchc
)
WHERE NOT (has_segment AND has_income)
