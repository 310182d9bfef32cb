-- Risks per whole control-owner text, largest first.
SELECT control_owners, count(*)::BIGINT AS n FROM risk_data WHERE control_owners IS NOT NULL
GROUP BY control_owners ORDER BY n DESC, control_owners
