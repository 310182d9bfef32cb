-- Percentage of risks with adequacy exactly 'Acceptable'.
SELECT coalesce(100.0 * count(*) FILTER (adequacy = 'Acceptable') / nullif(count(*) FILTER (true), 0), 0.0) AS adequacy_pct FROM risk_data
