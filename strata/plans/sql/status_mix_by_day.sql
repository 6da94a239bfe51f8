SELECT order_date, status, orders, orders / sum(orders) OVER (PARTITION BY order_date) AS share, revenue
FROM (SELECT order_date, status, count(*)::BIGINT AS orders, (sum(cents) * 0.01)::DECIMAL(18,2) AS revenue
      FROM {{_cents}} c WHERE order_date IS NOT NULL GROUP BY order_date, status) g
