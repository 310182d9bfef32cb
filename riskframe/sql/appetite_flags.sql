-- Appetite list, ceiling, excess, opportunity and register flags per risk (default policy).
WITH app AS (
  SELECT risk_type, risk_appetite,
    list_max(list_transform(risk_appetite, lambda r: CASE r WHEN 'Low' THEN 1 WHEN 'Moderate' THEN 2 WHEN 'High' THEN 3 WHEN 'Critical' THEN 4 END)) AS ceiling_rank
  FROM appetite WHERE policy = 'default'
),
f AS (
  SELECT d.id, coalesce(app.risk_appetite, []::VARCHAR[]) AS risk_appetite,
    CASE app.ceiling_rank WHEN 1 THEN 'Low' WHEN 2 THEN 'Moderate' WHEN 3 THEN 'High' WHEN 4 THEN 'Critical' END AS ceiling,
    coalesce((CASE d.residual_risk_rating WHEN 'Low' THEN 1 WHEN 'Moderate' THEN 2 WHEN 'High' THEN 3 WHEN 'Critical' THEN 4 END) > app.ceiling_rank, false) AS exceeds_appetite,
    coalesce(d.opportunity_type = 'Yes', false) AS is_opportunity
  FROM risk_data d LEFT JOIN app ON d.risk_type = app.risk_type
)
SELECT *, exceeds_appetite AND NOT is_opportunity AS in_register FROM f
