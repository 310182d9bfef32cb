-- Register rating counts (default policy) per unit and stage; risks without a unit count in every unit.
WITH app AS (
  SELECT risk_type,
    list_max(list_transform(risk_appetite, lambda r: CASE r WHEN 'Low' THEN 1 WHEN 'Moderate' THEN 2 WHEN 'High' THEN 3 WHEN 'Critical' THEN 4 END)) AS ceiling_rank
  FROM appetite WHERE policy = 'default'
),
reg AS (
  SELECT d.* FROM risk_data d JOIN app ON d.risk_type = app.risk_type
  WHERE (CASE d.residual_risk_rating WHEN 'Low' THEN 1 WHEN 'Moderate' THEN 2 WHEN 'High' THEN 3 WHEN 'Critical' THEN 4 END) > app.ceiling_rank
    AND d.opportunity_type IS DISTINCT FROM 'Yes'
),
u AS (SELECT DISTINCT unit FROM risk_data WHERE unit IS NOT NULL),
grid AS (SELECT s.stage, r.rating FROM (VALUES ('inherent'), ('residual')) s(stage),
  (VALUES ('Low'), ('Moderate'), ('High'), ('Critical')) r(rating)),
c AS (SELECT u.unit, reg.inherent_risk_rating, reg.residual_risk_rating FROM u JOIN reg ON reg.unit = u.unit OR reg.unit IS NULL),
cnt AS (
  SELECT unit, 'inherent' AS stage, inherent_risk_rating AS rating, count(*) AS n FROM c GROUP BY 1, 3
  UNION ALL SELECT unit, 'residual', residual_risk_rating, count(*) FROM c GROUP BY 1, 3
)
SELECT u.unit, grid.stage, grid.rating, coalesce(cnt.n, 0)::BIGINT AS n
FROM u CROSS JOIN grid LEFT JOIN cnt ON cnt.unit = u.unit AND cnt.stage = grid.stage AND cnt.rating = grid.rating
