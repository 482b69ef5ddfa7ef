-- Per event name: events without a variant and their share.
SELECT event_name, count(*) AS total_events,
       count(*) FILTER (WHERE test_version IS NULL) AS events_without_variant,
       count(*) FILTER (WHERE test_version IS NULL) / count(*) AS share_without_variant
FROM (SELECT event_name, list_filter(event_params, lambda e: e.key = 'test_version')[1].value.string_value AS test_version FROM web_events) GROUP BY event_name
