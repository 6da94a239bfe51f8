SELECT s.order_id, s.customer_id, s.order_date, s.amount, s.status, c.customer_name, c.segment, c.country,
       c.customer_id IS NOT NULL AS matched
FROM {{silver_orders}} s LEFT JOIN customer_ref c ON s.customer_id = c.customer_id
