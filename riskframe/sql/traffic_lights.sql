-- Highlight colours of both stored ratings, control adequacy and direction.
SELECT id,
  CASE inherent_risk_rating WHEN 'Low' THEN 'green' WHEN 'Moderate' THEN 'yellow' WHEN 'High' THEN 'orange' WHEN 'Critical' THEN 'red' END AS inherent_color,
  CASE residual_risk_rating WHEN 'Low' THEN 'green' WHEN 'Moderate' THEN 'yellow' WHEN 'High' THEN 'orange' WHEN 'Critical' THEN 'red' END AS residual_color,
  CASE adequacy WHEN 'Weak' THEN 'orange' WHEN 'Acceptable' THEN 'yellow' WHEN 'Strong' THEN 'green' END AS adequacy_color,
  CASE direction WHEN 'Increasing' THEN 'orange' WHEN 'Decreasing' THEN 'yellow' WHEN 'Stable' THEN 'green' END AS direction_color
FROM risk_data
