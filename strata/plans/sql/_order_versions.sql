-- Cleaned, filtered order rows with their landing time (every version kept).
SELECT * FROM (
  SELECT trim(order_id, ' ') AS order_id,
         trim(customer_id, ' ') AS customer_id,
         CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}')
              THEN try_strptime(order_date, '%Y-%m-%d')::DATE END AS order_date,
         trim(product_name, ' ') AS product_name,
         CASE WHEN regexp_full_match(trim(amount, ' '), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
              THEN try_cast(trim(amount, ' ') AS DOUBLE) END AS amount,
         upper(trim(status, ' ')) AS status,
         landed_at
  FROM order_feed
) v
WHERE order_id IS NOT NULL AND order_id <> '' AND customer_id IS NOT NULL AND customer_id <> ''
  AND amount IS NOT NULL AND NOT isnan(amount) AND amount > 0 AND amount < 'Infinity'::DOUBLE
