-- One row per order_id: the latest landed cleaned version (ties: greatest values).
SELECT order_id, customer_id, order_date, product_name, amount, status,
       'silver' AS _layer, current_timestamp::TIMESTAMP AS _silver_timestamp
FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC,
           customer_id DESC NULLS LAST, order_date DESC NULLS LAST, product_name DESC NULLS LAST,
           amount DESC NULLS LAST, status DESC NULLS LAST) AS rn
  FROM {{_order_versions}} ov
) r WHERE rn = 1
