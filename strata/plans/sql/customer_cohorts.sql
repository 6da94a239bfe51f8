WITH act AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month
             FROM {{silver_orders}} s WHERE order_date IS NOT NULL),
first AS (SELECT customer_id, min(month) AS cohort_month FROM act GROUP BY customer_id),
sized AS (SELECT cohort_month, count(*) AS cohort_size FROM first GROUP BY cohort_month),
counts AS (SELECT f.cohort_month, date_diff('month', f.cohort_month, a.month)::INTEGER AS months_since,
                  count(*) AS customers
           FROM act a JOIN first f USING (customer_id) GROUP BY 1, 2)
SELECT c.cohort_month, c.months_since, c.customers::BIGINT AS customers, s.cohort_size::BIGINT AS cohort_size,
       c.customers / s.cohort_size AS retention
FROM counts c JOIN sized s USING (cohort_month)
