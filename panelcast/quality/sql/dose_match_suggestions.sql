-- DuckDB counts edits in bytes, so each pair is first respelled with one ASCII letter per distinct character.
-- uses: dose_chart
WITH names AS (
    SELECT trim(regexp_replace(prod_desc || ' ' || pck_desc, '[ \t\n\v\f\r]+', ' ', 'g'), ' ') AS pack_name
    FROM (SELECT * FROM partner_results UNION ALL BY NAME SELECT * FROM dashboard_history)
    WHERE mkt = 'OAD' AND prod_desc IS NOT NULL AND pck_desc IS NOT NULL
    EXCEPT
    SELECT chart_name FROM dose_chart
),
letters AS (
    SELECT
        pack_name,
        chart_name,
        [if(c BETWEEN 'a' AND 'z', upper(c), c) FOR c IN regexp_extract_all(pack_name, '(?s).')] AS ours,
        [if(c BETWEEN 'a' AND 'z', upper(c), c) FOR c IN regexp_extract_all(chart_name, '(?s).')] AS theirs
    FROM names
    JOIN (SELECT DISTINCT chart_name FROM dose_chart) ON abs(length(pack_name) - length(chart_name)) <= 3
),
closest AS (
    SELECT pack_name, chart_name, levenshtein(
        array_to_string([chr(coalesce(list_position(theirs, c), 0) + 1) FOR c IN ours], ''),
        array_to_string([chr(list_position(theirs, c) + 1) FOR c IN theirs], '')
    )::INTEGER AS distance
    FROM letters
    QUALIFY distance <= 3 AND distance = min(distance) OVER (PARTITION BY pack_name)
)
SELECT pack_name, chart_name, distance FROM names LEFT JOIN closest USING (pack_name)
