SELECT context.referrer AS referrer, context.locale AS locale, count(*)::BIGINT AS purchases,
       count(DISTINCT user_id)::BIGINT AS buyers
FROM {{silver_events}} s WHERE event_type = 'purchase' GROUP BY 1, 2
