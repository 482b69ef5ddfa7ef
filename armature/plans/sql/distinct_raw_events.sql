-- Distinct raw event rows.
SELECT DISTINCT * FROM web_events
