-- All raw rows with the shard as a date.
SELECT *, strptime(event_date, '%Y%m%d')::DATE AS shard_day FROM web_events
