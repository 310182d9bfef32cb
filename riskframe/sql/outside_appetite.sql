-- Risks whose residual rating is set and is neither 'Low' nor 'Moderate'.
SELECT id, risk_description, risk_type, updated_by, date_last_updated, cause_consequences, risk_owners, inherent_risk_probability, inherent_risk_impact, inherent_risk_rating, control_owners, residual_risk_probability, residual_risk_impact, residual_risk_rating, controls, adequacy, direction, unit, status, opportunity_type, time_open, risk_category FROM risk_data WHERE residual_risk_rating IS NOT NULL AND residual_risk_rating NOT IN ('Low', 'Moderate')
