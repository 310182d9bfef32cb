-- Risks per exact risk type, largest first.
SELECT risk_type, count(*)::BIGINT AS n FROM risk_data WHERE risk_type IS NOT NULL
GROUP BY risk_type ORDER BY n DESC, risk_type
