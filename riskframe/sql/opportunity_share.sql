-- Share of opportunities and threats with count labels.
WITH c AS (SELECT CASE opportunity_type WHEN 'Yes' THEN 'Opportunities' WHEN 'No' THEN 'Threats' END AS value, count(*) AS n FROM risk_data WHERE CASE opportunity_type WHEN 'Yes' THEN 'Opportunities' WHEN 'No' THEN 'Threats' END IS NOT NULL GROUP BY 1)
SELECT value::VARCHAR AS value, n::BIGINT AS n, 100.0 * n / sum(n) OVER () AS pct,
  value::VARCHAR || ' (' || n::VARCHAR || ')' AS label
FROM c
