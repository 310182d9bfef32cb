-- Risks per exact status, sorted by status.
SELECT status, count(*)::BIGINT AS n FROM risk_data WHERE status IS NOT NULL GROUP BY status ORDER BY status
