-- Rating counts of filtered risks (2023-01-01 to 2025-12-31, unit 'Quality Assurance' or none)
-- and of those of them in the default-policy register.
WITH app AS (
  SELECT risk_type, risk_appetite,
    list_max(list_transform(risk_appetite, lambda r: CASE r WHEN 'Low' THEN 1 WHEN 'Moderate' THEN 2 WHEN 'High' THEN 3 WHEN 'Critical' THEN 4 END)) AS ceiling_rank
  FROM appetite WHERE policy = 'default'
),
f AS (
  SELECT d.*, coalesce((CASE d.residual_risk_rating WHEN 'Low' THEN 1 WHEN 'Moderate' THEN 2 WHEN 'High' THEN 3 WHEN 'Critical' THEN 4 END) > app.ceiling_rank, false)
      AND d.opportunity_type IS DISTINCT FROM 'Yes' AS in_reg
  FROM risk_data d LEFT JOIN app ON d.risk_type = app.risk_type
  WHERE d.date_last_updated BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'
    AND (d.unit = 'Quality Assurance' OR d.unit IS NULL)
),
scoped AS (SELECT 'all' AS scope, * FROM f UNION ALL SELECT 'register', * FROM f WHERE in_reg),
cnt AS (
  SELECT scope, 'inherent' AS stage, inherent_risk_rating AS rating, count(*) AS n FROM scoped GROUP BY 1, 3
  UNION ALL SELECT scope, 'residual', residual_risk_rating, count(*) FROM scoped GROUP BY 1, 3
),
grid AS (
  SELECT sc.scope, s.stage, r.rating FROM (VALUES ('all'), ('register')) sc(scope),
    (VALUES ('inherent'), ('residual')) s(stage), (VALUES ('Low'), ('Moderate'), ('High'), ('Critical')) r(rating)
)
SELECT grid.scope, grid.stage, grid.rating, coalesce(cnt.n, 0)::BIGINT AS n
FROM grid LEFT JOIN cnt ON cnt.scope = grid.scope AND cnt.stage = grid.stage AND cnt.rating = grid.rating
