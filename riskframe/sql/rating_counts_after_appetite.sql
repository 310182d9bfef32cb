-- Register risks per stored rating for each stage (default policy): 8 rows, zero-filled.
WITH app AS (
  SELECT risk_type, risk_appetite,
    list_max(list_transform(risk_appetite, lambda r: CASE r WHEN 'Low' THEN 1 WHEN 'Moderate' THEN 2 WHEN 'High' THEN 3 WHEN 'Critical' THEN 4 END)) AS ceiling_rank
  FROM appetite WHERE policy = 'default'
),
reg AS (
  SELECT d.* FROM risk_data d JOIN app ON d.risk_type = app.risk_type
  WHERE (CASE d.residual_risk_rating WHEN 'Low' THEN 1 WHEN 'Moderate' THEN 2 WHEN 'High' THEN 3 WHEN 'Critical' THEN 4 END) > app.ceiling_rank
  AND d.opportunity_type IS DISTINCT FROM 'Yes'
),
grid AS (SELECT s.stage, r.rating FROM (VALUES ('inherent'), ('residual')) s(stage),
  (VALUES ('Low'), ('Moderate'), ('High'), ('Critical')) r(rating)),
cnt AS (
  SELECT 'inherent' AS stage, inherent_risk_rating AS rating, count(*) AS n FROM reg GROUP BY 2
  UNION ALL SELECT 'residual', residual_risk_rating, count(*) FROM reg GROUP BY 2
)
SELECT grid.stage, grid.rating, coalesce(cnt.n, 0)::BIGINT AS n
FROM grid LEFT JOIN cnt ON grid.stage = cnt.stage AND grid.rating = cnt.rating
