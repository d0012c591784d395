-- The projection frame with each row's prediction from its income.
-- uses: projection_frame, ratio_parameters
SELECT f.*, f.est * p.slope AS prediction
FROM projection_frame f
LEFT JOIN ratio_parameters p
  ON [f.quarter, f.segment, f.market, f.packid] IS NOT DISTINCT FROM [p.quarter, p.segment, p.market, p.packid]
