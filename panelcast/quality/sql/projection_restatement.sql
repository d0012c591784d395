-- What restatement_report returns. The caller supplies early_projection: project_universe over early_market_lines.
-- uses: early_projection, project_universe
SELECT
    quarter, province, city,
    sum(early) AS early_sales,
    sum(final) AS final_sales,
    sum(final) / sum(early) AS ratio,
    max(early_flag) AS early_flag,
    max(final_flag) AS final_flag
FROM (
    SELECT *, sales AS early, flag AS early_flag FROM early_projection
    UNION ALL BY NAME
    SELECT *, sales AS final, flag AS final_flag FROM project_universe
)
GROUP BY quarter, province, city
