-- Risks per residual rating, with one group for NULL ratings.
SELECT residual_risk_rating, count(*)::BIGINT AS n FROM risk_data GROUP BY residual_risk_rating
