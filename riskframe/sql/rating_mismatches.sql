-- Stored ratings that disagree with the scoring matrix, one row per (id, stage).
WITH sm AS (SELECT probability, impact, rating FROM rating_matrix WHERE matrix = 'scoring'),
s AS (
  SELECT id, 'inherent' AS stage, CASE inherent_risk_probability WHEN 'Very Low' THEN 1 WHEN 'Low' THEN 2 WHEN 'Medium' THEN 3 WHEN 'High' THEN 4 WHEN 'Very High' THEN 5 END AS probability,
    CASE inherent_risk_impact WHEN 'Very Low' THEN 1 WHEN 'Low' THEN 2 WHEN 'Medium' THEN 3 WHEN 'High' THEN 4 WHEN 'Very High' THEN 5 END AS impact, inherent_risk_rating AS stored_rating FROM risk_data
  UNION ALL
  SELECT id, 'residual', CASE residual_risk_probability WHEN 'Very Low' THEN 1 WHEN 'Low' THEN 2 WHEN 'Medium' THEN 3 WHEN 'High' THEN 4 WHEN 'Very High' THEN 5 END, CASE residual_risk_impact WHEN 'Very Low' THEN 1 WHEN 'Low' THEN 2 WHEN 'Medium' THEN 3 WHEN 'High' THEN 4 WHEN 'Very High' THEN 5 END,
    residual_risk_rating FROM risk_data
),
r AS (SELECT s.*, sm.rating AS computed_rating FROM s JOIN sm USING (probability, impact))
SELECT id, stage, probability, impact, stored_rating, computed_rating FROM r
WHERE stored_rating IS DISTINCT FROM computed_rating
