-- 50 heat-map cells per unit; risks without a unit count in every unit.
WITH dm AS (SELECT probability, impact, rating FROM rating_matrix WHERE matrix = 'display'),
u AS (SELECT DISTINCT unit FROM risk_data WHERE unit IS NOT NULL),
c AS (SELECT u.unit AS u, d.* FROM u JOIN risk_data d ON d.unit = u.unit OR d.unit IS NULL),
cells AS (
  SELECT u, 'inherent' AS stage, CASE inherent_risk_probability WHEN 'Very Low' THEN 1 WHEN 'Low' THEN 2 WHEN 'Medium' THEN 3 WHEN 'High' THEN 4 WHEN 'Very High' THEN 5 END AS probability, CASE inherent_risk_impact WHEN 'Very Low' THEN 1 WHEN 'Low' THEN 2 WHEN 'Medium' THEN 3 WHEN 'High' THEN 4 WHEN 'Very High' THEN 5 END AS impact,
    inherent_risk_rating AS rating, date_last_updated, id FROM c
  UNION ALL
  SELECT u, 'residual', CASE residual_risk_probability WHEN 'Very Low' THEN 1 WHEN 'Low' THEN 2 WHEN 'Medium' THEN 3 WHEN 'High' THEN 4 WHEN 'Very High' THEN 5 END, CASE residual_risk_impact WHEN 'Very Low' THEN 1 WHEN 'Low' THEN 2 WHEN 'Medium' THEN 3 WHEN 'High' THEN 4 WHEN 'Very High' THEN 5 END,
    residual_risk_rating, date_last_updated, id FROM c
),
stats AS (
  SELECT u, stage, probability, impact, count(*) AS n,
    arg_min(rating, (date_last_updated IS NOT NULL, date_last_updated, -id)) AS oldest_rating
  FROM cells WHERE probability IS NOT NULL AND impact IS NOT NULL AND rating IN ('Low', 'Moderate', 'High', 'Critical')
  GROUP BY ALL
),
grid AS (
  SELECT u.unit, s.stage, p.p AS probability, i.i AS impact
  FROM u, (VALUES ('inherent'), ('residual')) s(stage), range(1, 6) p(p), range(1, 6) i(i)
)
SELECT grid.unit, grid.stage, grid.probability::INTEGER AS probability, grid.impact::INTEGER AS impact,
  coalesce(stats.n, 0)::BIGINT AS n,
  CASE WHEN stats.n > 0 THEN stats.oldest_rating ELSE dm.rating END AS rating
FROM grid
LEFT JOIN stats ON stats.u = grid.unit AND stats.stage = grid.stage AND stats.probability = grid.probability AND stats.impact = grid.impact
LEFT JOIN dm ON dm.probability = grid.probability AND dm.impact = grid.impact
