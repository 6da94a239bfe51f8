SELECT date_trunc('month', order_date)::DATE AS month, segment, count(*)::BIGINT AS orders,
       (sum(cents) * 0.01)::DECIMAL(18,2) AS revenue, count(DISTINCT customer_id)::BIGINT AS customers
FROM {{_enriched_cents}} x WHERE status = 'COMPLETED' AND order_date IS NOT NULL GROUP BY 1, 2
