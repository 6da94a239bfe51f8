-- For each product, the five others with the most customers in common.
WITH bought AS (SELECT DISTINCT customer_id, product_name FROM {{silver_orders}} s WHERE status = 'COMPLETED' AND product_name <> ''),
pairs AS (SELECT a.product_name, b.product_name AS also_bought, count(*)::BIGINT AS shared_customers
          FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_name <> b.product_name GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_name ORDER BY shared_customers DESC, also_bought)::INT AS rank FROM pairs)
SELECT product_name, rank, also_bought, shared_customers,
       shared_customers / (SELECT count(*) FROM bought b WHERE b.product_name = r.product_name) AS share
FROM ranked r WHERE rank <= 5
