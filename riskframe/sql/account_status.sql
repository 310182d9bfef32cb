-- Sign-in status of every account on 2025-06-30.
WITH a AS (
  SELECT *, CASE WHEN regexp_full_match(expiry_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                 THEN try_strptime(expiry_date, '%Y-%m-%d')::DATE END AS expiry
  FROM accounts
)
SELECT id, user_name, role, expiry,
  CASE WHEN NOT has_password THEN 'no_password'
       WHEN expiry_date IS NOT NULL AND expiry_date <> '' AND expiry IS NULL THEN 'invalid_expiry'
       WHEN expiry <= DATE '2025-06-30' THEN 'expired'
       WHEN role IS NULL OR role = '' THEN 'no_role'
       ELSE 'active' END AS status
FROM a
