SELECT 'user_id' AS column_name, (count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_values,
       bool_or(user_id IS NULL) AS has_null FROM event_feed
UNION ALL
SELECT 'session_id', (count(DISTINCT session_id) + max(CASE WHEN session_id IS NULL THEN 1 ELSE 0 END))::BIGINT,
       bool_or(session_id IS NULL) FROM event_feed
UNION ALL
SELECT 'event_type', (count(DISTINCT event_type) + max(CASE WHEN event_type IS NULL THEN 1 ELSE 0 END))::BIGINT,
       bool_or(event_type IS NULL) FROM event_feed
