WITH r AS (
  SELECT *, CASE WHEN regexp_full_match(trim(amount, ' '), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
                 THEN try_cast(trim(amount, ' ') AS DOUBLE) END AS amt
  FROM order_feed)
SELECT source_file, min(landed_at) AS landed_at, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE order_id IS NULL OR trim(order_id, ' ') = '')::BIGINT AS missing_order_id,
       count(*) FILTER (WHERE customer_id IS NULL OR trim(customer_id, ' ') = '')::BIGINT AS missing_customer_id,
       count(*) FILTER (WHERE amt IS NULL OR isnan(amt) OR amt <= 0 OR amt >= 'Infinity'::DOUBLE)::BIGINT AS bad_amount,
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}')
                                            AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL, false))::BIGINT
         AS bad_order_date,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_feed o2 WHERE o2.source_file = r.source_file)))::BIGINT
         AS exact_copies
FROM r GROUP BY source_file
