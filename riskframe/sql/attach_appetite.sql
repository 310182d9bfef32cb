-- Every risk with its type's accepted ratings (default policy); empty list when the type has no entry.
WITH app AS (
  SELECT risk_type, risk_appetite,
    list_max(list_transform(risk_appetite, lambda r: CASE r WHEN 'Low' THEN 1 WHEN 'Moderate' THEN 2 WHEN 'High' THEN 3 WHEN 'Critical' THEN 4 END)) AS ceiling_rank
  FROM appetite WHERE policy = 'default'
)
SELECT d.id, d.risk_type, coalesce(app.risk_appetite, []::VARCHAR[]) AS risk_appetite
FROM risk_data d LEFT JOIN app ON d.risk_type = app.risk_type
