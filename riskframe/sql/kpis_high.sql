-- Treatment KPIs for High risks.
SELECT
  coalesce(100.0 * count(*) FILTER (inherent_risk_rating = 'High' AND residual_risk_rating IS DISTINCT FROM 'High') / nullif(count(*) FILTER (inherent_risk_rating = 'High'), 0), 0.0) AS risk_reduction_pct,
  coalesce(100.0 * count(*) FILTER (status = 'Closed') / nullif(count(*) FILTER (true), 0), 0.0) AS action_completion_pct,
  coalesce(100.0 * count(*) FILTER (residual_risk_rating = 'High') / nullif(count(*) FILTER (true), 0), 0.0) AS residual_risk_pct
FROM risk_data
