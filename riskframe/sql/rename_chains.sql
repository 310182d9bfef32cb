-- Final description of every stored description renamed at least once, following renames in seq order.
WITH RECURSIVE ren AS (
  SELECT DISTINCT seq, target_key AS old, risk_description AS new FROM risk_changes
  WHERE target_table = 'risk_data' AND action = 'update' AND target_key IS NOT NULL
    AND risk_description IS NOT NULL AND risk_description <> target_key
),
walk(original, name, last_seq, renames) AS (
  SELECT o.original, o.original, -9223372036854775807, 0
  FROM (SELECT DISTINCT risk_description AS original FROM risk_data WHERE risk_description IS NOT NULL) o
  UNION ALL
  SELECT w.original, n.new, n.seq, w.renames + 1
  FROM walk w JOIN LATERAL (
    SELECT seq, new FROM ren WHERE ren.old = w.name AND ren.seq > w.last_seq ORDER BY seq LIMIT 1
  ) n ON true
)
SELECT original, arg_max(name, renames) AS final_name, max(renames)::BIGINT AS renames
FROM walk GROUP BY original HAVING max(renames) > 0
