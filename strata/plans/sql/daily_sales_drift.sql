WITH b AS (SELECT * FROM {{daily_sales}} d), s AS (SELECT * FROM served_daily_sales),
j AS (SELECT coalesce(s.sales_date, b.sales_date) AS sales_date,
             CASE WHEN b.sales_date IS NULL THEN 'only_served' WHEN s.sales_date IS NULL THEN 'only_built'
                  WHEN s.total_orders IS DISTINCT FROM b.total_orders OR s.total_revenue IS DISTINCT FROM b.total_revenue
                    OR s.avg_order_value IS DISTINCT FROM b.avg_order_value OR s.max_order_value IS DISTINCT FROM b.max_order_value
                    OR s.unique_customers IS DISTINCT FROM b.unique_customers THEN 'changed' END AS state,
             s.total_orders AS served_orders, b.total_orders AS built_orders,
             s.total_revenue AS served_revenue, b.total_revenue AS built_revenue,
             (b.total_revenue - s.total_revenue)::DECIMAL(18,2) AS revenue_delta
      FROM s FULL OUTER JOIN b ON s.sales_date = b.sales_date)
SELECT * FROM j WHERE state IS NOT NULL
