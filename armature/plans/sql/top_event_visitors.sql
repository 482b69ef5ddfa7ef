-- The 20 visitors with the most rows, with their share of all rows.
WITH counts AS (
    SELECT user_pseudo_id, count(*) AS event_count FROM web_events
    WHERE user_pseudo_id IS NOT NULL GROUP BY user_pseudo_id
)
SELECT user_pseudo_id, event_count, event_count / (SELECT count(*) FROM web_events) AS share,
       CAST(row_number() OVER (ORDER BY event_count DESC, user_pseudo_id) AS INTEGER) AS visitor_rank
FROM counts ORDER BY event_count DESC, user_pseudo_id LIMIT 20
