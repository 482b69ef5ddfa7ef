-- Per shard: rows, late rows and the largest lag in days.
WITH lagged AS (
    SELECT event_date, strptime(event_date, '%Y%m%d')::DATE - (DATE '1970-01-01' + CAST(floor(epoch(event_timestamp) / 86400) AS INTEGER)) AS lag FROM web_events
)
SELECT event_date, count(*) AS total_rows, count(*) FILTER (WHERE lag > 0) AS late_rows,
       CAST(coalesce(max(lag) FILTER (WHERE lag > 0), 0) AS INTEGER) AS max_days_late
FROM lagged GROUP BY event_date
