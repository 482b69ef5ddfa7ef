-- Base events from the connector source.
SELECT user_pseudo_id, event_name, event_params['test_version'].string_value AS test_version
FROM connector_events
WHERE event_params['test_version'].string_value IS NOT NULL
