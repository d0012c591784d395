-- The feed lines of any market that tell a price.
-- uses: current_codes
SELECT f.* REPLACE (current_code AS packid), sales / units AS price
FROM panel_feed f
JOIN current_codes ON packid = sent_code
WHERE isfinite(sales) AND isfinite(units) AND sales > 0 AND units > 0
