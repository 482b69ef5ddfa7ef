-- Variant and session id of every connector event (map-shaped parameters).
SELECT user_pseudo_id, event_name, event_timestamp,
       event_params['test_version'].string_value AS test_version,
       event_params['ga_session_id'].int_value AS ga_session_id
FROM connector_events
