-- risk_data without rows whose space-trimmed description equals a logged delete key.
WITH k AS (
  SELECT DISTINCT target_key FROM risk_changes
  WHERE target_table = 'risk_data' AND action = 'delete' AND target_key IS NOT NULL
)
SELECT id, risk_description, risk_type, updated_by, date_last_updated, cause_consequences, risk_owners, inherent_risk_probability, inherent_risk_impact, inherent_risk_rating, control_owners, residual_risk_probability, residual_risk_impact, residual_risk_rating, controls, adequacy, direction, unit, status, opportunity_type, time_open, risk_category FROM risk_data d
WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.target_key = trim(d.risk_description, ' '))
