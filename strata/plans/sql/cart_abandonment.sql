SELECT session_date, count(*)::BIGINT AS cart_sessions,
       count(*) FILTER (WHERE NOT coalesce(has_purchase, false))::BIGINT AS abandoned_sessions,
       count(*) FILTER (WHERE NOT coalesce(has_purchase, false)) / count(*) AS abandonment_rate
FROM {{_sessions}} x WHERE coalesce(has_cart, false) GROUP BY session_date
