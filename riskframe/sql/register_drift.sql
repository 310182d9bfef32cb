-- Multiset difference between the stored register and the register computed now (default policy).
WITH app AS (
  SELECT risk_type, risk_appetite,
    list_max(list_transform(risk_appetite, lambda r: CASE r WHEN 'Low' THEN 1 WHEN 'Moderate' THEN 2 WHEN 'High' THEN 3 WHEN 'Critical' THEN 4 END)) AS ceiling_rank
  FROM appetite WHERE policy = 'default'
),
reg AS (
  SELECT d.* FROM risk_data d JOIN app ON d.risk_type = app.risk_type
  WHERE (CASE d.residual_risk_rating WHEN 'Low' THEN 1 WHEN 'Moderate' THEN 2 WHEN 'High' THEN 3 WHEN 'Critical' THEN 4 END) > app.ceiling_rank
  AND d.opportunity_type IS DISTINCT FROM 'Yes'
),
t AS (
  SELECT risk_description, risk_type, updated_by, date_last_updated, cause_consequences, risk_owners, inherent_risk_probability, inherent_risk_impact, inherent_risk_rating, control_owners, residual_risk_probability, residual_risk_impact, residual_risk_rating, controls, 1 AS b, 0 AS a FROM risk_register
  UNION ALL SELECT risk_description, risk_type, updated_by, date_last_updated, cause_consequences, risk_owners, inherent_risk_probability, inherent_risk_impact, inherent_risk_rating, control_owners, residual_risk_probability, residual_risk_impact, residual_risk_rating, controls, 0, 1 FROM reg
),
c AS (SELECT risk_description, risk_type, updated_by, date_last_updated, cause_consequences, risk_owners, inherent_risk_probability, inherent_risk_impact, inherent_risk_rating, control_owners, residual_risk_probability, residual_risk_impact, residual_risk_rating, controls, sum(b) AS b, sum(a) AS a FROM t GROUP BY ALL)
SELECT CASE WHEN a > b THEN 'added' ELSE 'removed' END AS change, abs(a - b)::BIGINT AS copies, risk_description, risk_type, updated_by, date_last_updated, cause_consequences, risk_owners, inherent_risk_probability, inherent_risk_impact, inherent_risk_rating, control_owners, residual_risk_probability, residual_risk_impact, residual_risk_rating, controls
FROM c WHERE a <> b
