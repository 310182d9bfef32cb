-- Both stage ratings recomputed from the level labels with the scoring matrix.
WITH sm AS (SELECT probability, impact, rating FROM rating_matrix WHERE matrix = 'scoring')
SELECT d.id,
  (SELECT sm.rating FROM sm WHERE sm.probability = CASE d.inherent_risk_probability WHEN 'Very Low' THEN 1 WHEN 'Low' THEN 2 WHEN 'Medium' THEN 3 WHEN 'High' THEN 4 WHEN 'Very High' THEN 5 END AND sm.impact = CASE d.inherent_risk_impact WHEN 'Very Low' THEN 1 WHEN 'Low' THEN 2 WHEN 'Medium' THEN 3 WHEN 'High' THEN 4 WHEN 'Very High' THEN 5 END) AS inherent_rating,
  (SELECT sm.rating FROM sm WHERE sm.probability = CASE d.residual_risk_probability WHEN 'Very Low' THEN 1 WHEN 'Low' THEN 2 WHEN 'Medium' THEN 3 WHEN 'High' THEN 4 WHEN 'Very High' THEN 5 END AND sm.impact = CASE d.residual_risk_impact WHEN 'Very Low' THEN 1 WHEN 'Low' THEN 2 WHEN 'Medium' THEN 3 WHEN 'High' THEN 4 WHEN 'Very High' THEN 5 END) AS residual_rating
FROM risk_data d
