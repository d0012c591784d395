-- uses: normalize_panel, market_lines, current_codes
SELECT p.*, CASE WHEN NOT has_late THEN 'kept' WHEN has_early THEN 'updated' ELSE 'inserted' END AS merge_state
FROM normalize_panel p
JOIN (
    SELECT
        [year, date, quarter, pchc, market, atc3, molecule, current_code] AS panel_key,
        bool_or(received_at < TIMESTAMPTZ '2020-07-01 00:00:00+00') AS has_early,
        bool_or(received_at >= TIMESTAMPTZ '2020-07-01 00:00:00+00') AS has_late
    FROM market_lines
    JOIN current_codes ON packid IS NOT DISTINCT FROM sent_code
    GROUP BY ALL
) ON panel_key IS NOT DISTINCT FROM [year, date, quarter, pchc, market, atc3, molecule, packid]
