-- Stored register rows after partial patches: each supplied column takes the latest supplied value.
WITH pa AS (
  SELECT DISTINCT seq, target_key, risk_description, risk_type, updated_by, date_last_updated, cause_consequences, risk_owners, inherent_risk_probability, inherent_risk_impact, control_owners, residual_risk_probability, residual_risk_impact, controls, adequacy, direction, unit, status, opportunity_type FROM risk_changes
  WHERE target_table = 'risk_register' AND action = 'update' AND target_key IS NOT NULL
),
p AS (
  SELECT target_key,
    arg_max(risk_type, seq) FILTER (risk_type IS NOT NULL) AS p_risk_type,
    arg_max(updated_by, seq) FILTER (updated_by IS NOT NULL) AS p_updated_by,
    arg_max(date_last_updated, seq) FILTER (date_last_updated IS NOT NULL) AS p_date_last_updated,
    arg_max(cause_consequences, seq) FILTER (cause_consequences IS NOT NULL) AS p_cause_consequences,
    arg_max(risk_owners, seq) FILTER (risk_owners IS NOT NULL) AS p_risk_owners,
    arg_max(inherent_risk_probability, seq) FILTER (inherent_risk_probability IS NOT NULL) AS p_inherent_risk_probability,
    arg_max(inherent_risk_impact, seq) FILTER (inherent_risk_impact IS NOT NULL) AS p_inherent_risk_impact,
    arg_max(control_owners, seq) FILTER (control_owners IS NOT NULL) AS p_control_owners,
    arg_max(residual_risk_probability, seq) FILTER (residual_risk_probability IS NOT NULL) AS p_residual_risk_probability,
    arg_max(residual_risk_impact, seq) FILTER (residual_risk_impact IS NOT NULL) AS p_residual_risk_impact,
    arg_max(controls, seq) FILTER (controls IS NOT NULL) AS p_controls
  FROM pa GROUP BY target_key
)
SELECT r.risk_description, coalesce(p.p_risk_type, r.risk_type) AS risk_type, coalesce(p.p_updated_by, r.updated_by) AS updated_by, coalesce(p.p_date_last_updated, r.date_last_updated) AS date_last_updated, coalesce(p.p_cause_consequences, r.cause_consequences) AS cause_consequences, coalesce(p.p_risk_owners, r.risk_owners) AS risk_owners, coalesce(p.p_inherent_risk_probability, r.inherent_risk_probability) AS inherent_risk_probability, coalesce(p.p_inherent_risk_impact, r.inherent_risk_impact) AS inherent_risk_impact, r.inherent_risk_rating, coalesce(p.p_control_owners, r.control_owners) AS control_owners, coalesce(p.p_residual_risk_probability, r.residual_risk_probability) AS residual_risk_probability, coalesce(p.p_residual_risk_impact, r.residual_risk_impact) AS residual_risk_impact, r.residual_risk_rating, coalesce(p.p_controls, r.controls) AS controls
FROM risk_register r LEFT JOIN p ON r.risk_description = p.target_key
