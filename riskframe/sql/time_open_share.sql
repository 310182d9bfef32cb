-- Share of each exact days-open value with a count label.
WITH c AS (SELECT time_open AS value, count(*) AS n FROM risk_data WHERE time_open IS NOT NULL GROUP BY 1)
SELECT value::INTEGER AS value, n::BIGINT AS n, 100.0 * n / sum(n) OVER () AS pct,
  value::VARCHAR || ' (' || n::VARCHAR || ')' AS label
FROM c
