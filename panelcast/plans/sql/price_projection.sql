-- uses: quoted_projection
SELECT year, quarter, province, city, market, atc3, molecule, packid, price, sales / price AS units, sales
FROM quoted_projection
WHERE price > 0 AND isfinite(price)
