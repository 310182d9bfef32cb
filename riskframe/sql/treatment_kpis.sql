-- All treatment KPIs in one row.
SELECT
  coalesce(100.0 * count(*) FILTER (inherent_risk_rating = 'Critical' AND residual_risk_rating IS DISTINCT FROM 'Critical') / nullif(count(*) FILTER (inherent_risk_rating = 'Critical'), 0), 0.0) AS critical_reduction_pct,
  coalesce(100.0 * count(*) FILTER (residual_risk_rating = 'Critical') / nullif(count(*) FILTER (true), 0), 0.0) AS critical_residual_pct,
  coalesce(100.0 * count(*) FILTER (inherent_risk_rating = 'High' AND residual_risk_rating IS DISTINCT FROM 'High') / nullif(count(*) FILTER (inherent_risk_rating = 'High'), 0), 0.0) AS high_reduction_pct,
  coalesce(100.0 * count(*) FILTER (residual_risk_rating = 'High') / nullif(count(*) FILTER (true), 0), 0.0) AS high_residual_pct,
  coalesce(100.0 * count(*) FILTER (status = 'Closed') / nullif(count(*) FILTER (true), 0), 0.0) AS completion_pct,
  coalesce(100.0 * count(*) FILTER (adequacy = 'Acceptable') / nullif(count(*) FILTER (true), 0), 0.0) AS adequacy_pct,
  coalesce(100.0 * count(*) FILTER (direction = 'Stable') / nullif(count(*) FILTER (true), 0), 0.0) AS direction_pct
FROM risk_data
