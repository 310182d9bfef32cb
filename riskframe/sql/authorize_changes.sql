-- Decision per distinct logged change: may its submitter make it, by role and target table.
WITH ch AS (SELECT DISTINCT seq, actor, action, target_table FROM risk_changes),
acct AS (SELECT user_name, arg_min(id, id) AS actor_id, arg_min(role, id) AS role FROM accounts GROUP BY user_name)
SELECT ch.seq, ch.actor, ch.action, ch.target_table, acct.actor_id, acct.role,
  coalesce(
    (ch.action = 'insert' AND ch.target_table IN ('risk_data', 'risk_register') AND acct.actor_id IS NOT NULL)
    OR (ch.action IN ('update', 'delete') AND ch.target_table = 'risk_data' AND acct.role IN ('admin', 'superadmin'))
    OR (ch.action IN ('update', 'delete') AND ch.target_table = 'risk_register' AND acct.role = 'admin'),
    false) AS allowed
FROM ch LEFT JOIN acct ON ch.actor = acct.user_name
