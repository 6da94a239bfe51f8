SELECT trim(order_id, ' ') AS order_id, count(DISTINCT order_id)::BIGINT AS raw_variants, count(*)::BIGINT AS rows,
       max(landed_at) AS latest_landed_at
FROM order_feed WHERE order_id IS NOT NULL AND trim(order_id, ' ') <> ''
GROUP BY trim(order_id, ' ') HAVING count(DISTINCT order_id) >= 2
