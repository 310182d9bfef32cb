-- Rating counts per unit and stage; risks without a unit count in every unit.
WITH u AS (SELECT DISTINCT unit FROM risk_data WHERE unit IS NOT NULL),
grid AS (SELECT s.stage, r.rating FROM (VALUES ('inherent'), ('residual')) s(stage),
  (VALUES ('Low'), ('Moderate'), ('High'), ('Critical')) r(rating)),
c AS (SELECT u.unit, d.inherent_risk_rating, d.residual_risk_rating FROM u JOIN risk_data d ON d.unit = u.unit OR d.unit IS NULL),
cnt AS (
  SELECT unit, 'inherent' AS stage, inherent_risk_rating AS rating, count(*) AS n FROM c GROUP BY 1, 3
  UNION ALL SELECT unit, 'residual', residual_risk_rating, count(*) FROM c GROUP BY 1, 3
)
SELECT u.unit, grid.stage, grid.rating, coalesce(cnt.n, 0)::BIGINT AS n
FROM u CROSS JOIN grid LEFT JOIN cnt ON cnt.unit = u.unit AND cnt.stage = grid.stage AND cnt.rating = grid.rating
