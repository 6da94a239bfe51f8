WITH stages(stage_no, layer, entity) AS (VALUES
  (1, 'bronze', 'orders'), (2, 'bronze', 'events'), (3, 'silver', 'orders'), (4, 'silver', 'events'),
  (5, 'gold', 'daily_sales'), (6, 'gold', 'customer_summary'), (7, 'gold', 'event_funnel'),
  (8, 'serving', 'daily_sales'), (9, 'serving', 'customer_summary'), (10, 'serving', 'event_funnel')),
d AS (SELECT *, (run_start AT TIME ZONE 'UTC')::DATE AS run_day FROM run_log),
latest AS (SELECT run_day, layer, entity, arg_max(status, log_id) AS last_status, max(log_id) AS last_log_id
           FROM d GROUP BY 1, 2, 3),
grid AS (SELECT DISTINCT run_day FROM d)
SELECT g.run_day, st.stage_no::INTEGER AS stage_no, st.layer, st.entity, l.last_status, l.last_log_id
FROM grid g CROSS JOIN stages st
LEFT JOIN latest l ON l.run_day = g.run_day AND l.layer = st.layer AND l.entity = st.entity
WHERE l.last_status IS NULL OR l.last_status <> 'SUCCESS'
