-- Share of each non-NULL residual rating with a count label.
WITH c AS (SELECT residual_risk_rating AS value, count(*) AS n FROM risk_data WHERE residual_risk_rating IS NOT NULL GROUP BY 1)
SELECT value::VARCHAR AS value, n::BIGINT AS n, 100.0 * n / sum(n) OVER () AS pct,
  value::VARCHAR || ' (' || n::VARCHAR || ')' AS label
FROM c
