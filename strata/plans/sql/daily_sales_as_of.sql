SELECT order_date AS sales_date, count(*)::INTEGER AS total_orders, (sum(cents) * 0.01)::DECIMAL(18,2) AS total_revenue,
       (((sum(cents) * 2 + count(*)) // (count(*) * 2)) * 0.01)::DECIMAL(18,2) AS avg_order_value,
       (max(cents) * 0.01)::DECIMAL(18,2) AS max_order_value, count(DISTINCT customer_id)::INTEGER AS unique_customers
FROM (SELECT *, (round(amount::VARCHAR::DECIMAL(38,10), 2) * 100)::BIGINT AS cents FROM {{snapshot_as_of}} s
      WHERE status = 'COMPLETED' AND order_date IS NOT NULL) c
GROUP BY order_date
