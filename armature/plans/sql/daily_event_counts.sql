-- Rows per shard and event name.
SELECT event_date, event_name, count(*) AS event_count FROM web_events GROUP BY event_date, event_name
