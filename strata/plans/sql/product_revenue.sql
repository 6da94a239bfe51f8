SELECT product_name, count(*)::BIGINT AS orders, (sum(cents) * 0.01)::DECIMAL(18,2) AS revenue,
       count(DISTINCT customer_id)::BIGINT AS customers
FROM {{_cents}} c WHERE status = 'COMPLETED'
GROUP BY product_name
