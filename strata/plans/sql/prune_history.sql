WITH v AS (SELECT DISTINCT * FROM {{_order_versions}} ov),
m AS (SELECT order_id, max(landed_at) FILTER (WHERE landed_at <= TIMESTAMPTZ '2025-12-31 00:00:00+00' - INTERVAL 168 HOUR) AS m
      FROM v GROUP BY order_id)
SELECT order_id, customer_id, order_date, product_name, amount, status, landed_at
FROM v JOIN m USING (order_id) WHERE m.m IS NULL OR landed_at >= m.m
