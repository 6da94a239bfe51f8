WITH s AS (SELECT * FROM {{silver_events}} x),
u AS (SELECT user_id, count(*)::BIGINT AS events, count(DISTINCT session_id)::BIGINT AS sessions FROM s GROUP BY user_id)
SELECT row_number() OVER (ORDER BY events DESC, user_id)::INTEGER AS rank, user_id, events, sessions,
       events / (SELECT count(*) FROM s) AS share
FROM u ORDER BY events DESC, user_id LIMIT 20
