-- Risks per stored rating for each stage: 8 rows, zero-filled.
WITH grid AS (SELECT s.stage, r.rating FROM (VALUES ('inherent'), ('residual')) s(stage),
  (VALUES ('Low'), ('Moderate'), ('High'), ('Critical')) r(rating)),
cnt AS (
  SELECT 'inherent' AS stage, inherent_risk_rating AS rating, count(*) AS n FROM risk_data GROUP BY 2
  UNION ALL SELECT 'residual', residual_risk_rating, count(*) FROM risk_data GROUP BY 2
)
SELECT grid.stage, grid.rating, coalesce(cnt.n, 0)::BIGINT AS n
FROM grid LEFT JOIN cnt ON grid.stage = cnt.stage AND grid.rating = cnt.rating
