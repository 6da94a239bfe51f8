SELECT row_number() OVER (ORDER BY lifetime_value DESC, customer_id)::INTEGER AS rank, customer_id,
       lifetime_value, total_orders
FROM {{customer_summary}} c ORDER BY lifetime_value DESC, customer_id LIMIT 100
