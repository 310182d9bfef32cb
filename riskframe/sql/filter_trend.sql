-- Trend filter: types Financial, Operational or NULL; any owner; updated 2024-01-01 to 2025-06-30.
SELECT id, risk_description, risk_type, updated_by, date_last_updated, cause_consequences, risk_owners, inherent_risk_probability, inherent_risk_impact, inherent_risk_rating, control_owners, residual_risk_probability, residual_risk_impact, residual_risk_rating, controls, adequacy, direction, unit, status, opportunity_type, time_open, risk_category FROM risk_data WHERE (risk_type IN ('Financial Risk', 'Operational Risk') OR risk_type IS NULL)
  AND date_last_updated BETWEEN DATE '2024-01-01' AND DATE '2025-06-30'
