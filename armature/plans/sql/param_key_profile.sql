-- Parameter keys: elements, rows holding the key, and filled value slots.
WITH rows_ AS (SELECT row_number() OVER () AS rid, event_params FROM web_events),
elements AS (SELECT rid, unnest(event_params) AS p FROM rows_)
SELECT p.key AS param_key, count(*) AS occurrences, count(DISTINCT rid) AS events_with_key,
       count(p.value.string_value) AS string_filled, count(p.value.int_value) AS int_filled
FROM elements GROUP BY p.key
