SELECT (event_timestamp AT TIME ZONE 'UTC')::DATE AS event_date, count(DISTINCT user_id)::BIGINT AS active_users,
       count(*)::BIGINT AS events, count(DISTINCT session_id)::BIGINT AS sessions
FROM {{silver_events}} s WHERE event_timestamp IS NOT NULL GROUP BY 1
