-- 'Opportunities' for exactly 'Yes', 'Threats' for exactly 'No', else NULL.
SELECT id, CASE opportunity_type WHEN 'Yes' THEN 'Opportunities' WHEN 'No' THEN 'Threats' END AS opportunity_label
FROM risk_data
