-- Refused distinct changes per submitter, action, target table and reason, most frequent first.
WITH ch AS (SELECT DISTINCT seq, actor, action, target_table FROM risk_changes),
acct AS (SELECT user_name, arg_min(id, id) AS actor_id, arg_min(role, id) AS role FROM accounts GROUP BY user_name),
d AS (
  SELECT ch.*, acct.actor_id, acct.role,
    coalesce(
      (ch.action = 'insert' AND ch.target_table IN ('risk_data', 'risk_register') AND acct.actor_id IS NOT NULL)
      OR (ch.action IN ('update', 'delete') AND ch.target_table = 'risk_data' AND acct.role IN ('admin', 'superadmin'))
      OR (ch.action IN ('update', 'delete') AND ch.target_table = 'risk_register' AND acct.role = 'admin'),
      false) AS allowed
  FROM ch LEFT JOIN acct ON ch.actor = acct.user_name
)
SELECT actor, action, target_table,
  CASE WHEN NOT coalesce(action IN ('insert', 'update', 'delete') AND target_table IN ('risk_data', 'risk_register'), false)
         THEN 'unknown_action'
       WHEN actor_id IS NULL THEN 'unknown_actor'
       ELSE 'role' END AS reason,
  count(*)::BIGINT AS n
FROM d WHERE NOT allowed
GROUP BY ALL
ORDER BY n DESC, actor NULLS FIRST, action, target_table, reason
