-- Every uploaded line as a new risk: strictly parsed date, ratings as supplied, new ids ascending with seq.
SELECT (coalesce((SELECT max(id) FROM risk_data), 0) + 1 + seq - (SELECT min(seq) FROM risk_upload))::BIGINT AS id,
  risk_description, risk_type, updated_by,
  CASE WHEN regexp_full_match(date_last_updated, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
       THEN try_strptime(date_last_updated, '%Y-%m-%d')::DATE END AS date_last_updated,
  cause_consequences, risk_owners, inherent_risk_probability, inherent_risk_impact, inherent_risk_rating,
  control_owners, residual_risk_probability, residual_risk_impact, residual_risk_rating, controls,
  NULL::VARCHAR AS adequacy, NULL::VARCHAR AS direction, NULL::VARCHAR AS unit, NULL::VARCHAR AS status,
  NULL::VARCHAR AS opportunity_type, NULL::INTEGER AS time_open, NULL::VARCHAR AS risk_category, seq
FROM risk_upload
