WITH cs AS (SELECT c.*, r.segment FROM {{customer_summary}} c LEFT JOIN customer_ref r USING (customer_id)),
g AS (SELECT segment, count(*) AS customers, sum(total_orders) AS orders, sum((lifetime_value * 100)::BIGINT) AS cents
      FROM cs GROUP BY segment)
SELECT segment, customers::BIGINT AS customers, orders::BIGINT AS orders, (cents * 0.01)::DECIMAL(18,2) AS lifetime_value,
       (((cents * 2 + customers) // (customers * 2)) * 0.01)::DECIMAL(18,2) AS value_per_customer
FROM g
