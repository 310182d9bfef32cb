-- 50 heat-map cells: counted risks per stage and cell, labelled by the oldest risk or the display matrix.
WITH dm AS (SELECT probability, impact, rating FROM rating_matrix WHERE matrix = 'display'),
cells AS (
  SELECT 'inherent' AS stage, CASE inherent_risk_probability WHEN 'Very Low' THEN 1 WHEN 'Low' THEN 2 WHEN 'Medium' THEN 3 WHEN 'High' THEN 4 WHEN 'Very High' THEN 5 END AS probability, CASE inherent_risk_impact WHEN 'Very Low' THEN 1 WHEN 'Low' THEN 2 WHEN 'Medium' THEN 3 WHEN 'High' THEN 4 WHEN 'Very High' THEN 5 END AS impact,
    inherent_risk_rating AS rating, date_last_updated, id FROM risk_data
  UNION ALL
  SELECT 'residual', CASE residual_risk_probability WHEN 'Very Low' THEN 1 WHEN 'Low' THEN 2 WHEN 'Medium' THEN 3 WHEN 'High' THEN 4 WHEN 'Very High' THEN 5 END, CASE residual_risk_impact WHEN 'Very Low' THEN 1 WHEN 'Low' THEN 2 WHEN 'Medium' THEN 3 WHEN 'High' THEN 4 WHEN 'Very High' THEN 5 END,
    residual_risk_rating, date_last_updated, id FROM risk_data
),
counted AS (
  SELECT * FROM cells WHERE probability IS NOT NULL AND impact IS NOT NULL
    AND rating IN ('Low', 'Moderate', 'High', 'Critical')
),
stats AS (
  SELECT stage, probability, impact, count(*) AS n,
    arg_min(rating, (date_last_updated IS NOT NULL, date_last_updated, -id)) AS oldest_rating
  FROM counted GROUP BY ALL
),
grid AS (
  SELECT s.stage, p.p AS probability, i.i AS impact
  FROM (VALUES ('inherent'), ('residual')) s(stage), range(1, 6) p(p), range(1, 6) i(i)
)
SELECT grid.stage, grid.probability::INTEGER AS probability, grid.impact::INTEGER AS impact,
  coalesce(stats.n, 0)::BIGINT AS n,
  CASE WHEN stats.n > 0 THEN stats.oldest_rating ELSE dm.rating END AS rating
FROM grid
LEFT JOIN stats ON stats.stage = grid.stage AND stats.probability = grid.probability AND stats.impact = grid.impact
LEFT JOIN dm ON dm.probability = grid.probability AND dm.impact = grid.impact
ORDER BY 1, 2, 3
