SELECT hour(event_timestamp AT TIME ZONE 'UTC')::INTEGER AS hour_of_day, event_type, count(*)::BIGINT AS events,
       count(DISTINCT user_id)::BIGINT AS users
FROM {{silver_events}} s WHERE event_timestamp IS NOT NULL GROUP BY 1, 2
