-- One row per raw event and broken rule.
WITH tagged AS (
    SELECT event_date, event_timestamp, event_name, user_pseudo_id, event_params, list_filter(event_params, lambda e: e.key = 'test_version')[1].value.string_value AS v,
           len(list_filter(event_params, lambda e: e.key = 'test_version')) AS variant_keys,
           len(list_filter(event_params, lambda e: e.key = 'ga_session_id' AND e.value.int_value IS NULL)) AS bad_sessions
    FROM web_events
), reasons AS (
    SELECT *, list_filter([
        CASE WHEN user_pseudo_id IS NULL THEN 'null_user_id' END,
        CASE WHEN event_params IS NULL OR len(event_params) = 0 THEN 'no_params' END,
        CASE WHEN variant_keys >= 2 THEN 'repeated_variant_key' END,
        CASE WHEN bad_sessions > 0 THEN 'session_id_not_integer' END,
        CASE WHEN v IS NOT NULL AND v NOT IN (SELECT test_version FROM arms WHERE test_version IS NOT NULL) THEN 'unknown_variant' END
    ], lambda r: r IS NOT NULL) AS rs FROM tagged
)
SELECT event_date, event_timestamp, event_name, user_pseudo_id, unnest(rs) AS reason FROM reasons
