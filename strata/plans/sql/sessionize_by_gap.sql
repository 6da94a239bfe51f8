WITH e AS (SELECT user_id, session_id, event_timestamp,
                  lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS prev
           FROM {{silver_events}} s WHERE event_timestamp IS NOT NULL),
f AS (SELECT *, sum(CASE WHEN prev IS NULL OR event_timestamp - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user_id ORDER BY event_timestamp ROWS UNBOUNDED PRECEDING) AS sid FROM e)
SELECT user_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end, count(*)::BIGINT AS events,
       count(DISTINCT session_id)::BIGINT AS source_sessions
FROM f GROUP BY user_id, sid
