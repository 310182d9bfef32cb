-- Logged inserts added to risk_data: the first submission of each new description, rated on write.
-- New ids: one above the largest existing id, then increasing with seq from the first candidate seq.
WITH sm AS (SELECT probability, impact, rating FROM rating_matrix WHERE matrix = 'scoring'),
cand AS (
  SELECT DISTINCT seq, risk_description, risk_type, updated_by, date_last_updated, cause_consequences, risk_owners, inherent_risk_probability, inherent_risk_impact, control_owners, residual_risk_probability, residual_risk_impact, controls, adequacy, direction, unit, status, opportunity_type FROM risk_changes
  WHERE target_table = 'risk_data' AND action = 'insert' AND risk_description IS NOT NULL
),
win AS (SELECT * FROM cand QUALIFY row_number() OVER (PARTITION BY risk_description ORDER BY seq) = 1),
fresh AS (SELECT * FROM win WHERE risk_description NOT IN (SELECT risk_description FROM risk_data WHERE risk_description IS NOT NULL))
SELECT seq,
  (coalesce((SELECT max(id) FROM risk_data), 0) + 1 + seq - (SELECT min(seq) FROM cand))::BIGINT AS id,
  risk_description, risk_type, updated_by, date_last_updated, cause_consequences, risk_owners,
  inherent_risk_probability, inherent_risk_impact,
  (SELECT sm.rating FROM sm WHERE sm.probability = CASE inherent_risk_probability WHEN 'Very Low' THEN 1 WHEN 'Low' THEN 2 WHEN 'Medium' THEN 3 WHEN 'High' THEN 4 WHEN 'Very High' THEN 5 END AND sm.impact = CASE inherent_risk_impact WHEN 'Very Low' THEN 1 WHEN 'Low' THEN 2 WHEN 'Medium' THEN 3 WHEN 'High' THEN 4 WHEN 'Very High' THEN 5 END) AS inherent_risk_rating,
  control_owners, residual_risk_probability, residual_risk_impact,
  (SELECT sm.rating FROM sm WHERE sm.probability = CASE residual_risk_probability WHEN 'Very Low' THEN 1 WHEN 'Low' THEN 2 WHEN 'Medium' THEN 3 WHEN 'High' THEN 4 WHEN 'Very High' THEN 5 END AND sm.impact = CASE residual_risk_impact WHEN 'Very Low' THEN 1 WHEN 'Low' THEN 2 WHEN 'Medium' THEN 3 WHEN 'High' THEN 4 WHEN 'Very High' THEN 5 END) AS residual_risk_rating,
  controls, adequacy, direction, unit, status, opportunity_type,
  NULL::INTEGER AS time_open, NULL::VARCHAR AS risk_category
FROM fresh
