-- What all_markets_run returns for one market, if market_lines stands for all of that market's feed lines.
-- uses: price_projection
SELECT market, quarter, province, city, count(*) AS row_count, sum(sales) AS sales, sum(units) AS units
FROM price_projection
GROUP BY ALL
