-- Risks per whole risk-owner text, largest first.
SELECT risk_owners, count(*)::BIGINT AS n FROM risk_data WHERE risk_owners IS NOT NULL
GROUP BY risk_owners ORDER BY n DESC, risk_owners
