-- Distinct (visitor, variant) pairs with a variant page view.
SELECT DISTINCT user_pseudo_id, test_version FROM (
    SELECT user_pseudo_id, event_name, list_filter(event_params, lambda e: e.key = 'test_version')[1].value.string_value AS test_version FROM web_events
) WHERE event_name = 'page_view' AND test_version IS NOT NULL
