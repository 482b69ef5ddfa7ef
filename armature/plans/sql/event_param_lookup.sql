-- Variant and session id of every raw event.
SELECT user_pseudo_id, event_name, event_timestamp,
       list_filter(event_params, lambda e: e.key = 'test_version')[1].value.string_value AS test_version,
       list_filter(event_params, lambda e: e.key = 'ga_session_id')[1].value.int_value AS ga_session_id
FROM web_events
