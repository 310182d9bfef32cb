-- Percentage of risks with direction exactly 'Stable'.
SELECT coalesce(100.0 * count(*) FILTER (direction = 'Stable') / nullif(count(*) FILTER (true), 0), 0.0) AS direction_pct FROM risk_data
