SELECT country, count(*)::BIGINT AS orders, (sum(cents) * 0.01)::DECIMAL(18,2) AS revenue,
       count(DISTINCT customer_id)::BIGINT AS customers
FROM {{_enriched_cents}} x GROUP BY country
