-- uses: normalize_panel
SELECT
    year, date, quarter, pchc, market, atc3, molecule, packid,
    sales / units AS price,
    median(sales / units) OVER peers AS median_price
FROM normalize_panel
WHERE sales > 0 AND units > 0
WINDOW peers AS (PARTITION BY packid, quarter)
QUALIFY count(*) OVER peers >= 5 AND (price > 3 * median_price OR price < median_price / 3)
