WITH b AS (SELECT * FROM {{daily_sales}} d)
SELECT coalesce(b.sales_date, s.sales_date) AS sales_date,
       CASE WHEN b.sales_date IS NOT NULL THEN b.total_orders ELSE s.total_orders END AS total_orders,
       CASE WHEN b.sales_date IS NOT NULL THEN b.total_revenue ELSE s.total_revenue END AS total_revenue,
       CASE WHEN b.sales_date IS NOT NULL THEN b.avg_order_value ELSE s.avg_order_value END AS avg_order_value,
       CASE WHEN b.sales_date IS NOT NULL THEN b.max_order_value ELSE s.max_order_value END AS max_order_value,
       CASE WHEN b.sales_date IS NOT NULL THEN b.unique_customers ELSE s.unique_customers END AS unique_customers,
       CASE WHEN b.sales_date IS NOT NULL THEN TIMESTAMPTZ '2026-01-31 01:00:00+00' ELSE s._gold_timestamp END
         AS _gold_timestamp
FROM served_daily_sales s FULL OUTER JOIN b ON s.sales_date = b.sales_date
