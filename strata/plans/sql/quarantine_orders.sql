SELECT * FROM (
  SELECT order_id, customer_id, order_date, product_name, amount, status, source_file, landed_at,
         CASE WHEN order_id IS NULL OR trim(order_id, ' ') = '' THEN 'missing_order_id'
              WHEN customer_id IS NULL OR trim(customer_id, ' ') = '' THEN 'missing_customer_id'
              WHEN NOT coalesce(amt > 0 AND amt < 'Infinity'::DOUBLE, false) THEN 'bad_amount'
              WHEN NOT coalesce(regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}')
                                AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL, false) THEN 'bad_order_date'
         END AS reason
  FROM (SELECT *, CASE WHEN regexp_full_match(trim(amount, ' '), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
                       THEN try_cast(trim(amount, ' ') AS DOUBLE) END AS amt FROM order_feed) f
) q WHERE reason IS NOT NULL
