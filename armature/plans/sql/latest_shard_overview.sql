-- Rows, visitors and session ids of the latest daily shard.
WITH shard AS (SELECT * FROM web_events WHERE event_date = (SELECT max(event_date) FROM web_events))
SELECT count(*) AS total_event_rows, count(DISTINCT user_pseudo_id) AS unique_users,
       count(DISTINCT list_filter(event_params, lambda e: e.key = 'ga_session_id')[1].value.int_value) AS unique_sessions
FROM shard
