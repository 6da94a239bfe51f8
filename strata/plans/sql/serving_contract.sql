WITH ds AS (SELECT * FROM {{daily_sales}} a), cs AS (SELECT * FROM {{customer_summary}} b),
ef AS (SELECT * FROM {{event_funnel}} c),
r AS (
  SELECT 'daily_sales' AS table_name,
         count(*) FILTER (WHERE sales_date IS NULL OR total_orders IS NULL OR total_revenue IS NULL
                          OR avg_order_value IS NULL OR max_order_value IS NULL OR unique_customers IS NULL) AS not_null,
         0 AS too_long, 0 AS overflow,
         count(sales_date) - count(DISTINCT sales_date) AS duplicate_key FROM ds
  UNION ALL
  SELECT 'customer_summary',
         count(*) FILTER (WHERE customer_id IS NULL OR total_orders IS NULL OR lifetime_value IS NULL
                          OR avg_order_value IS NULL),
         count(*) FILTER (WHERE length(customer_id) > 50), 0,
         count(customer_id) - count(DISTINCT customer_id) FROM cs
  UNION ALL
  SELECT 'event_funnel',
         count(*) FILTER (WHERE event_type IS NULL OR event_count IS NULL OR unique_users IS NULL),
         count(*) FILTER (WHERE length(event_type) > 100), 0,
         count(event_type) - count(DISTINCT event_type) FROM ef)
SELECT table_name, check_name, violations::BIGINT AS violations, violations = 0 AS passed
FROM r UNPIVOT (violations FOR check_name IN (not_null, too_long, overflow, duplicate_key))
