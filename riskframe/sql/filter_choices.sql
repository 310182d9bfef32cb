-- Choice lists of the dashboard filters and account forms, from the data.
WITH v AS (
  SELECT DISTINCT 'owner' AS list, risk_owners AS value FROM risk_data WHERE risk_owners IS NOT NULL
  UNION SELECT DISTINCT 'category', risk_category FROM risk_data WHERE risk_category IS NOT NULL
  UNION SELECT DISTINCT 'residual_rating', residual_risk_rating FROM risk_data WHERE residual_risk_rating IS NOT NULL
  UNION SELECT DISTINCT 'trend_type', risk_type FROM risk_data
  UNION SELECT DISTINCT 'trend_owner', risk_owners FROM risk_data
  UNION SELECT DISTINCT 'role', role FROM accounts
  UNION SELECT DISTINCT 'user_name', user_name FROM accounts
)
SELECT list, value FROM v ORDER BY list, value NULLS FIRST
