-- Earliest and latest update dates, each falling back to the reporting day 2025-06-30.
SELECT coalesce(min(date_last_updated), DATE '2025-06-30') AS min_date,
       coalesce(max(date_last_updated), DATE '2025-06-30') AS max_date
FROM risk_data
