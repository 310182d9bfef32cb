-- Risks above their type's appetite ceiling (default policy) that are not opportunities.
WITH app AS (
  SELECT risk_type, risk_appetite,
    list_max(list_transform(risk_appetite, lambda r: CASE r WHEN 'Low' THEN 1 WHEN 'Moderate' THEN 2 WHEN 'High' THEN 3 WHEN 'Critical' THEN 4 END)) AS ceiling_rank
  FROM appetite WHERE policy = 'default'
)
SELECT d.*, app.risk_appetite
FROM risk_data d JOIN app ON d.risk_type = app.risk_type
WHERE (CASE d.residual_risk_rating WHEN 'Low' THEN 1 WHEN 'Moderate' THEN 2 WHEN 'High' THEN 3 WHEN 'Critical' THEN 4 END) > app.ceiling_rank
  AND d.opportunity_type IS DISTINCT FROM 'Yes'
