SELECT 'order_feed' AS table_name, 'raw' AS layer, (SELECT count(*) FROM order_feed)::BIGINT AS row_count,
       (SELECT count(*) FROM (DESCRIBE order_feed))::INTEGER AS column_count
UNION ALL SELECT 'event_feed', 'raw', (SELECT count(*) FROM event_feed), (SELECT count(*) FROM (DESCRIBE event_feed))
UNION ALL SELECT 'customer_ref', 'reference', (SELECT count(*) FROM customer_ref), (SELECT count(*) FROM (DESCRIBE customer_ref))
UNION ALL SELECT 'source_specs', 'reference', (SELECT count(*) FROM source_specs), (SELECT count(*) FROM (DESCRIBE source_specs))
UNION ALL SELECT 'served_daily_sales', 'serving', (SELECT count(*) FROM served_daily_sales),
          (SELECT count(*) FROM (DESCRIBE served_daily_sales))
UNION ALL SELECT 'run_log', 'audit', (SELECT count(*) FROM run_log), (SELECT count(*) FROM (DESCRIBE run_log))
