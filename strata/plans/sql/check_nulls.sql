WITH s AS (SELECT * FROM {{silver_orders}} x), c AS (
SELECT 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL)::BIGINT AS null_count FROM s
UNION ALL SELECT 'customer_id', count(*) FILTER (WHERE customer_id IS NULL)::BIGINT FROM s
UNION ALL SELECT 'order_date', count(*) FILTER (WHERE order_date IS NULL)::BIGINT FROM s
UNION ALL SELECT 'amount', count(*) FILTER (WHERE amount IS NULL OR isnan(amount))::BIGINT FROM s
)
SELECT column_name, null_count, null_count = 0 AS passed FROM c
