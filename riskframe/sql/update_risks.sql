-- risk_data after logged updates: the latest update per exact description overwrites the entered columns, re-rated.
WITH sm AS (SELECT probability, impact, rating FROM rating_matrix WHERE matrix = 'scoring'),
ups AS (
  SELECT DISTINCT seq, target_key, risk_description, risk_type, updated_by, date_last_updated, cause_consequences, risk_owners, inherent_risk_probability, inherent_risk_impact, control_owners, residual_risk_probability, residual_risk_impact, controls, adequacy, direction, unit, status, opportunity_type FROM risk_changes
  WHERE target_table = 'risk_data' AND action = 'update' AND target_key IS NOT NULL
),
win AS (SELECT * FROM ups QUALIFY row_number() OVER (PARTITION BY target_key ORDER BY seq DESC) = 1),
rated AS (
  SELECT win.*, (SELECT sm.rating FROM sm WHERE sm.probability = CASE inherent_risk_probability WHEN 'Very Low' THEN 1 WHEN 'Low' THEN 2 WHEN 'Medium' THEN 3 WHEN 'High' THEN 4 WHEN 'Very High' THEN 5 END AND sm.impact = CASE inherent_risk_impact WHEN 'Very Low' THEN 1 WHEN 'Low' THEN 2 WHEN 'Medium' THEN 3 WHEN 'High' THEN 4 WHEN 'Very High' THEN 5 END) AS inherent_risk_rating,
    (SELECT sm.rating FROM sm WHERE sm.probability = CASE residual_risk_probability WHEN 'Very Low' THEN 1 WHEN 'Low' THEN 2 WHEN 'Medium' THEN 3 WHEN 'High' THEN 4 WHEN 'Very High' THEN 5 END AND sm.impact = CASE residual_risk_impact WHEN 'Very Low' THEN 1 WHEN 'Low' THEN 2 WHEN 'Medium' THEN 3 WHEN 'High' THEN 4 WHEN 'Very High' THEN 5 END) AS residual_risk_rating
  FROM win
)
SELECT d.id,
  CASE WHEN u.target_key IS NULL THEN d.risk_description ELSE u.risk_description END AS risk_description,
  CASE WHEN u.target_key IS NULL THEN d.risk_type ELSE u.risk_type END AS risk_type,
  CASE WHEN u.target_key IS NULL THEN d.updated_by ELSE u.updated_by END AS updated_by,
  CASE WHEN u.target_key IS NULL THEN d.date_last_updated ELSE u.date_last_updated END AS date_last_updated,
  CASE WHEN u.target_key IS NULL THEN d.cause_consequences ELSE u.cause_consequences END AS cause_consequences,
  CASE WHEN u.target_key IS NULL THEN d.risk_owners ELSE u.risk_owners END AS risk_owners,
  CASE WHEN u.target_key IS NULL THEN d.inherent_risk_probability ELSE u.inherent_risk_probability END AS inherent_risk_probability,
  CASE WHEN u.target_key IS NULL THEN d.inherent_risk_impact ELSE u.inherent_risk_impact END AS inherent_risk_impact,
  CASE WHEN u.target_key IS NULL THEN d.inherent_risk_rating ELSE u.inherent_risk_rating END AS inherent_risk_rating,
  CASE WHEN u.target_key IS NULL THEN d.control_owners ELSE u.control_owners END AS control_owners,
  CASE WHEN u.target_key IS NULL THEN d.residual_risk_probability ELSE u.residual_risk_probability END AS residual_risk_probability,
  CASE WHEN u.target_key IS NULL THEN d.residual_risk_impact ELSE u.residual_risk_impact END AS residual_risk_impact,
  CASE WHEN u.target_key IS NULL THEN d.residual_risk_rating ELSE u.residual_risk_rating END AS residual_risk_rating,
  CASE WHEN u.target_key IS NULL THEN d.controls ELSE u.controls END AS controls,
  CASE WHEN u.target_key IS NULL THEN d.adequacy ELSE u.adequacy END AS adequacy,
  CASE WHEN u.target_key IS NULL THEN d.direction ELSE u.direction END AS direction,
  CASE WHEN u.target_key IS NULL THEN d.unit ELSE u.unit END AS unit,
  CASE WHEN u.target_key IS NULL THEN d.status ELSE u.status END AS status,
  CASE WHEN u.target_key IS NULL THEN d.opportunity_type ELSE u.opportunity_type END AS opportunity_type,
  d.time_open, d.risk_category
FROM risk_data d LEFT JOIN rated u ON d.risk_description = u.target_key
