-- Smallest id whose description, with surrounding spaces removed, equals the key.
SELECT min(id) AS id FROM risk_data WHERE trim(risk_description, ' ') = 'Unplanned outage of the central case-management platform – Head office'
