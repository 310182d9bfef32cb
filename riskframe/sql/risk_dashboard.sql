-- Observed (type, residual rating) pairs with counts, sorted by key.
SELECT risk_type, residual_risk_rating, count(*)::BIGINT AS n FROM risk_data
WHERE risk_type IS NOT NULL AND residual_risk_rating IS NOT NULL
GROUP BY risk_type, residual_risk_rating ORDER BY risk_type, residual_risk_rating
