WITH act AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month
             FROM {{silver_orders}} s WHERE order_date IS NOT NULL),
first AS (SELECT customer_id, min(month) AS first_month FROM act GROUP BY customer_id)
SELECT month, count(*)::BIGINT AS customers, count(*) FILTER (WHERE month > first_month)::BIGINT AS returning,
       (count(*) - count(*) FILTER (WHERE month > first_month))::BIGINT AS new_customers
FROM act JOIN first USING (customer_id) GROUP BY month
