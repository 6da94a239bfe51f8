-- One row per session with a timed event.
SELECT session_id, min(event_timestamp) AS first_ts, max(event_timestamp) AS last_ts, count(*) AS events,
       bool_or(event_type = 'add_to_cart') AS has_cart, bool_or(event_type = 'purchase') AS has_purchase,
       (min(event_timestamp) AT TIME ZONE 'UTC')::DATE AS session_date
FROM {{silver_events}} s WHERE event_timestamp IS NOT NULL GROUP BY session_id
