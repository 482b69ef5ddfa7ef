-- Events, distinct visitors and distinct session ids per variant.
SELECT test_version, count(*) AS total_events, count(DISTINCT user_pseudo_id) AS unique_users,
       count(DISTINCT session) AS unique_sessions
FROM (SELECT user_pseudo_id, list_filter(event_params, lambda e: e.key = 'test_version')[1].value.string_value AS test_version, list_filter(event_params, lambda e: e.key = 'ga_session_id')[1].value.int_value AS session FROM web_events)
WHERE test_version IS NOT NULL GROUP BY test_version
