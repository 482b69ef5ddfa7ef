-- Base events: every raw event that carries a variant, duplicates kept.
SELECT user_pseudo_id, event_name, test_version FROM (
    SELECT user_pseudo_id, event_name, list_filter(event_params, lambda e: e.key = 'test_version')[1].value.string_value AS test_version FROM web_events
) WHERE test_version IS NOT NULL
