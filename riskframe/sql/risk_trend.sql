-- Risks per update date and type, zero-filled over observed dates x observed types.
WITH c AS (SELECT date_last_updated, risk_type FROM risk_data
           WHERE date_last_updated IS NOT NULL AND risk_type IS NOT NULL),
grid AS (SELECT d.date_last_updated, t.risk_type
         FROM (SELECT DISTINCT date_last_updated FROM c) d, (SELECT DISTINCT risk_type FROM c) t),
cnt AS (SELECT date_last_updated, risk_type, count(*) AS n FROM c GROUP BY ALL)
SELECT grid.date_last_updated, grid.risk_type, coalesce(cnt.n, 0)::BIGINT AS n
FROM grid LEFT JOIN cnt USING (date_last_updated, risk_type)
