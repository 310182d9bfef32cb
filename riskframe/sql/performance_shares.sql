-- Pie-chart shares of filtered risks (2023-01-01 to 2025-12-31, owner 'Director of Operations').
WITH f AS (
  SELECT * FROM risk_data
  WHERE date_last_updated BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'
    AND risk_owners = 'Director of Operations'
),
v AS (
  SELECT 'residual_risk_rating' AS metric, residual_risk_rating AS value FROM f
  UNION ALL SELECT 'status', status FROM f
  UNION ALL SELECT 'time_open', time_open::VARCHAR FROM f
  UNION ALL SELECT 'opportunity', CASE opportunity_type WHEN 'Yes' THEN 'Opportunities' WHEN 'No' THEN 'Threats' END FROM f
),
c AS (SELECT metric, value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY ALL)
SELECT metric, value, n::BIGINT AS n, 100.0 * n / sum(n) OVER (PARTITION BY metric) AS pct,
  value || ' (' || n::VARCHAR || ')' AS label
FROM c
