-- Open register risks last updated over a year before the end of 2025, with the number of them per owner.
WITH ranks(rating, n) AS (VALUES ('Low', 1), ('Moderate', 2), ('High', 3), ('Critical', 4)),
ceilings AS (
  SELECT a.risk_type, max(r.n) AS ceiling
  FROM (SELECT risk_type, unnest(risk_appetite) AS rating FROM appetite WHERE policy = 'default') a JOIN ranks r USING (rating)
  GROUP BY a.risk_type
)
SELECT d.risk_owners, count(*) OVER (PARTITION BY d.risk_owners)::BIGINT AS owner_total, d.id, d.risk_description, d.risk_type,
  d.residual_risk_rating, d.date_last_updated, (DATE '2025-12-31' - d.date_last_updated)::INT AS days_since_update
FROM risk_data d JOIN ceilings c USING (risk_type) JOIN ranks r ON r.rating = d.residual_risk_rating
WHERE r.n > c.ceiling AND d.opportunity_type IS DISTINCT FROM 'Yes' AND d.status = 'Open'
  AND DATE '2025-12-31' - d.date_last_updated > 365
