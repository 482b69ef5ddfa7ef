-- Seconds from first variant view to the next purchase click.
WITH ev AS (
    SELECT user_pseudo_id, event_name, event_timestamp, device.category AS device_category,
           list_filter(event_params, lambda e: e.key = 'test_version')[1].value.string_value AS test_version, (DATE '1970-01-01' + CAST(floor(epoch(event_timestamp) / 86400) AS INTEGER)) AS event_day
    FROM web_events
), exposure AS (
    SELECT user_pseudo_id, test_version, min(event_timestamp) AS exposed_at FROM ev
    WHERE event_name = 'page_view' AND test_version IS NOT NULL AND user_pseudo_id IS NOT NULL
    GROUP BY user_pseudo_id, test_version
), timed AS (
    SELECT x.user_pseudo_id, x.test_version,
           floor((epoch_us(min(c.event_timestamp)) - epoch_us(x.exposed_at) + 5000) / 10000) / 100.0 AS time_to_convert_seconds
    FROM exposure x JOIN ev c ON c.user_pseudo_id = x.user_pseudo_id
    WHERE c.event_name = 'purchase_click' AND c.test_version IS NOT NULL AND c.event_timestamp >= x.exposed_at
    GROUP BY x.user_pseudo_id, x.test_version, x.exposed_at
)
SELECT * FROM timed
