WITH v AS (SELECT DISTINCT * FROM {{_order_versions}} ov),
r AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at, status NULLS FIRST, amount NULLS FIRST) AS rf,
             row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, status DESC NULLS LAST,
                                amount DESC NULLS LAST) AS rl
      FROM v),
g AS (SELECT order_id, count(*) AS versions, count(DISTINCT (status, amount)) AS kinds,
             max(status) FILTER (WHERE rf = 1) AS first_status, max(status) FILTER (WHERE rl = 1) AS final_status,
             max(amount) FILTER (WHERE rf = 1) AS first_amount, max(amount) FILTER (WHERE rl = 1) AS final_amount,
             min(landed_at) AS first_landed_at, max(landed_at) AS final_landed_at
      FROM r GROUP BY order_id)
SELECT order_id, versions::BIGINT AS versions, first_status, final_status, first_amount, final_amount,
       first_landed_at, final_landed_at
FROM g WHERE versions >= 2 AND kinds >= 2
