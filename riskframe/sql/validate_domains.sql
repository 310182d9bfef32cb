-- Rows with NULL or out-of-list enumerated values, naming the bad columns in check order.
WITH b AS (
  SELECT id, list_filter([
    CASE WHEN risk_type IS NULL OR risk_type NOT IN ('Strategic Risk', 'Operational Risk', 'Compliance Risk', 'Reputational Risk', 'Financial Risk', 'Regulatory Risk', 'Environmental Risk', 'Human Resource Risk', 'Supply Chain Risk', 'Ethical Risk', 'Technological Risk', 'Public Health Risk') THEN 'risk_type' END,
    CASE WHEN inherent_risk_probability IS NULL OR inherent_risk_probability NOT IN ('Very Low', 'Low', 'Medium', 'High', 'Very High') THEN 'inherent_risk_probability' END,
    CASE WHEN inherent_risk_impact IS NULL OR inherent_risk_impact NOT IN ('Very Low', 'Low', 'Medium', 'High', 'Very High') THEN 'inherent_risk_impact' END,
    CASE WHEN residual_risk_probability IS NULL OR residual_risk_probability NOT IN ('Very Low', 'Low', 'Medium', 'High', 'Very High') THEN 'residual_risk_probability' END,
    CASE WHEN residual_risk_impact IS NULL OR residual_risk_impact NOT IN ('Very Low', 'Low', 'Medium', 'High', 'Very High') THEN 'residual_risk_impact' END,
    CASE WHEN inherent_risk_rating IS NULL OR inherent_risk_rating NOT IN ('Low', 'Moderate', 'High', 'Critical') THEN 'inherent_risk_rating' END,
    CASE WHEN residual_risk_rating IS NULL OR residual_risk_rating NOT IN ('Low', 'Moderate', 'High', 'Critical') THEN 'residual_risk_rating' END,
    CASE WHEN adequacy IS NULL OR adequacy NOT IN ('Weak', 'Acceptable', 'Strong') THEN 'adequacy' END,
    CASE WHEN direction IS NULL OR direction NOT IN ('Increasing', 'Decreasing', 'Stable') THEN 'direction' END,
    CASE WHEN status IS NULL OR status NOT IN ('Open', 'Closed') THEN 'status' END,
    CASE WHEN opportunity_type IS NULL OR opportunity_type NOT IN ('No', 'Yes') THEN 'opportunity_type' END
  ], lambda x: x IS NOT NULL) AS bad_columns
  FROM risk_data
)
SELECT id, bad_columns FROM b WHERE len(bad_columns) > 0
