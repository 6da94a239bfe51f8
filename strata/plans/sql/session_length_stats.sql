SELECT session_date, count(*)::BIGINT AS sessions, count(*) FILTER (WHERE events = 1)::BIGINT AS single_event,
       avg(events) AS avg_events, avg((epoch_us(last_ts) - epoch_us(first_ts)) / 1000000.0) AS avg_seconds,
       max((epoch_us(last_ts) - epoch_us(first_ts)) / 1000000.0) AS max_seconds
FROM {{_sessions}} x GROUP BY session_date
