-- Distinct visitors with a variant purchase click.
SELECT DISTINCT user_pseudo_id FROM (
    SELECT user_pseudo_id, event_name, list_filter(event_params, lambda e: e.key = 'test_version')[1].value.string_value AS test_version FROM web_events
) WHERE event_name = 'purchase_click' AND test_version IS NOT NULL
