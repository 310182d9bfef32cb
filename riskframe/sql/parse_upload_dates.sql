-- Typed upload dates parsed as year-month-day (one- or two-digit month and day); anything else is NULL.
SELECT seq, date_last_updated AS date_text,
  CASE WHEN regexp_full_match(date_last_updated, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
       THEN try_strptime(date_last_updated, '%Y-%m-%d')::DATE END AS date_last_updated
FROM risk_upload
