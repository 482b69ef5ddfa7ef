-- Events per name in the latest daily shard, most frequent first.
WITH shard AS (SELECT * FROM web_events WHERE event_date = (SELECT max(event_date) FROM web_events))
SELECT event_name, count(*) AS event_count FROM shard GROUP BY event_name
ORDER BY event_count DESC, event_name
