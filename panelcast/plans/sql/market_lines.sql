-- The feed lines of the delivered market, NaN read as null.
SELECT * REPLACE (if(isnan(units), NULL, units) AS units, if(isnan(sales), NULL, sales) AS sales)
FROM panel_feed
WHERE market = 'OAD'
  AND molecule IN (SELECT upper(molecule) FROM market_molecules WHERE molecule_cn IS NOT NULL)
