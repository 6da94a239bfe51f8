SELECT row_number() OVER (ORDER BY sales_date DESC)::INTEGER AS rank, sales_date, total_orders, total_revenue
FROM {{daily_sales}} d ORDER BY sales_date DESC LIMIT 30
