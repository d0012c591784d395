-- The market's feed lines that an early run would have seen.
-- uses: market_lines
SELECT * FROM market_lines WHERE received_at < TIMESTAMPTZ '2020-07-15 00:00:00+00'
