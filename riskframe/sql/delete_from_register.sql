-- Stored register rows whose description matches no logged register delete exactly.
SELECT risk_description, risk_type, updated_by, date_last_updated, cause_consequences, risk_owners, inherent_risk_probability, inherent_risk_impact, inherent_risk_rating, control_owners, residual_risk_probability, residual_risk_impact, residual_risk_rating, controls FROM risk_register r
WHERE r.risk_description IS NULL OR r.risk_description NOT IN (
  SELECT target_key FROM risk_changes
  WHERE target_table = 'risk_register' AND action = 'delete' AND target_key IS NOT NULL
)
