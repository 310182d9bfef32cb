-- Groups of two or more risks whose descriptions match ignoring case and surrounding white space.
WITH k AS (
  SELECT id, risk_description,
    lower(regexp_replace(risk_description, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS description_key
  FROM risk_data WHERE risk_description IS NOT NULL
)
SELECT description_key, count(*)::BIGINT AS n, list(id ORDER BY id) AS ids,
  count(DISTINCT risk_description)::BIGINT AS variants
FROM k GROUP BY description_key HAVING count(*) >= 2
