-- The stored register plus one rated row per logged register insertion.
WITH sm AS (SELECT probability, impact, rating FROM rating_matrix WHERE matrix = 'scoring'),
ins AS (
  SELECT DISTINCT seq, risk_description, risk_type, updated_by, date_last_updated, cause_consequences, risk_owners, inherent_risk_probability, inherent_risk_impact, control_owners, residual_risk_probability, residual_risk_impact, controls, adequacy, direction, unit, status, opportunity_type FROM risk_changes
  WHERE target_table = 'risk_register' AND action = 'insert'
)
SELECT risk_description, risk_type, updated_by, date_last_updated, cause_consequences, risk_owners, inherent_risk_probability, inherent_risk_impact, inherent_risk_rating, control_owners, residual_risk_probability, residual_risk_impact, residual_risk_rating, controls FROM risk_register
UNION ALL
SELECT risk_description, risk_type, updated_by, date_last_updated, cause_consequences, risk_owners,
  inherent_risk_probability, inherent_risk_impact,
  (SELECT sm.rating FROM sm WHERE sm.probability = CASE inherent_risk_probability WHEN 'Very Low' THEN 1 WHEN 'Low' THEN 2 WHEN 'Medium' THEN 3 WHEN 'High' THEN 4 WHEN 'Very High' THEN 5 END AND sm.impact = CASE inherent_risk_impact WHEN 'Very Low' THEN 1 WHEN 'Low' THEN 2 WHEN 'Medium' THEN 3 WHEN 'High' THEN 4 WHEN 'Very High' THEN 5 END),
  control_owners, residual_risk_probability, residual_risk_impact,
  (SELECT sm.rating FROM sm WHERE sm.probability = CASE residual_risk_probability WHEN 'Very Low' THEN 1 WHEN 'Low' THEN 2 WHEN 'Medium' THEN 3 WHEN 'High' THEN 4 WHEN 'Very High' THEN 5 END AND sm.impact = CASE residual_risk_impact WHEN 'Very Low' THEN 1 WHEN 'Low' THEN 2 WHEN 'Medium' THEN 3 WHEN 'High' THEN 4 WHEN 'Very High' THEN 5 END),
  controls
FROM ins
