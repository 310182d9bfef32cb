-- Final counts of distinct changes per submission day, action and target table.
SELECT CAST(submitted_at AS DATE) AS day, action, target_table, count(*)::BIGINT AS n
FROM (SELECT DISTINCT seq, submitted_at, action, target_table FROM risk_changes)
GROUP BY ALL
