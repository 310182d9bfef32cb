-- The newest risk whose description equals the key exactly.
SELECT id, risk_description, risk_type, updated_by, date_last_updated, cause_consequences, risk_owners, inherent_risk_probability, inherent_risk_impact, inherent_risk_rating, control_owners, residual_risk_probability, residual_risk_impact, residual_risk_rating, controls, adequacy, direction, unit, status, opportunity_type, time_open, risk_category FROM risk_data WHERE risk_description = 'Unplanned outage of the central case-management platform – Head office'
ORDER BY date_last_updated DESC NULLS LAST, id LIMIT 1
