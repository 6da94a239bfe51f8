SELECT order_id, customer_id, order_date, amount, status FROM {{silver_orders}} s
WHERE NOT EXISTS (SELECT 1 FROM customer_ref c WHERE c.customer_id = s.customer_id)
