-- Logged inserts and updates of risk_data whose entered levels rate above the type's appetite.
WITH sm AS (SELECT probability, impact, rating FROM rating_matrix WHERE matrix = 'scoring'),
app AS (
  SELECT risk_type, risk_appetite,
    list_max(list_transform(risk_appetite, lambda r: CASE r WHEN 'Low' THEN 1 WHEN 'Moderate' THEN 2 WHEN 'High' THEN 3 WHEN 'Critical' THEN 4 END)) AS ceiling_rank
  FROM appetite WHERE policy = 'default'
),
ch AS (
  SELECT DISTINCT seq, submitted_at, action, target_table, risk_description, risk_type,
    residual_risk_probability, residual_risk_impact, opportunity_type
  FROM risk_changes WHERE target_table = 'risk_data' AND action IN ('insert', 'update')
),
r AS (SELECT ch.*, (SELECT sm.rating FROM sm WHERE sm.probability = CASE residual_risk_probability WHEN 'Very Low' THEN 1 WHEN 'Low' THEN 2 WHEN 'Medium' THEN 3 WHEN 'High' THEN 4 WHEN 'Very High' THEN 5 END AND sm.impact = CASE residual_risk_impact WHEN 'Very Low' THEN 1 WHEN 'Low' THEN 2 WHEN 'Medium' THEN 3 WHEN 'High' THEN 4 WHEN 'Very High' THEN 5 END) AS residual_rating FROM ch)
SELECT r.seq, r.submitted_at, r.action, r.risk_description, r.risk_type, r.residual_rating,
  CASE app.ceiling_rank WHEN 1 THEN 'Low' WHEN 2 THEN 'Moderate' WHEN 3 THEN 'High' WHEN 4 THEN 'Critical' END AS ceiling
FROM r JOIN app ON r.risk_type = app.risk_type
WHERE (CASE r.residual_rating WHEN 'Low' THEN 1 WHEN 'Moderate' THEN 2 WHEN 'High' THEN 3 WHEN 'Critical' THEN 4 END) > app.ceiling_rank AND r.opportunity_type IS DISTINCT FROM 'Yes'
