WITH calendar AS (
    SELECT n, strftime(DATE '2019-01-01' + to_months(n::INTEGER), '%Y%m') AS date FROM range(18) AS months(n)
),
reported AS (SELECT DISTINCT pchc, n FROM panel_feed JOIN calendar USING (date) WHERE pchc IS NOT NULL),
silent AS (
    SELECT s.pchc, c.date, c.n - row_number() OVER (PARTITION BY s.pchc ORDER BY c.n) AS run
    FROM (SELECT pchc, min(n) AS first_month FROM reported GROUP BY pchc) s
    JOIN calendar c ON c.n > s.first_month
    ANTI JOIN reported r ON r.pchc = s.pchc AND r.n = c.n
)
SELECT
    pchc,
    min(date) AS gap_start,
    max(date) AS gap_end,
    count(*)::INTEGER AS gap_months,
    max(date) = '202006' AS still_open
FROM silent
GROUP BY pchc, run
