-- uses: normalize_panel
SELECT *, least(months_2019, months_2020) AS cnt_min, greatest(months_2019, months_2020) AS cnt_max
FROM (
    SELECT
        province, city, district, pchc, market, substr(quarter, 5, 2) AS qtr,
        count(DISTINCT substr(date, 5, 2)) FILTER (year = '2019') AS months_2019,
        count(DISTINCT substr(date, 5, 2)) FILTER (year = '2020') AS months_2020
    FROM normalize_panel
    GROUP BY ALL
)
