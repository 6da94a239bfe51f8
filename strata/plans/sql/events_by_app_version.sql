SELECT (event_timestamp AT TIME ZONE 'UTC')::DATE AS event_date, app_version, count(*)::BIGINT AS events,
       count(DISTINCT user_id)::BIGINT AS users, count(*) FILTER (WHERE context.locale IS NOT NULL)::BIGINT AS locale_known
FROM {{silver_events}} s WHERE event_timestamp IS NOT NULL GROUP BY 1, 2
