SELECT e.*, (round(amount::VARCHAR::DECIMAL(38,10), 2) * 100)::BIGINT AS cents FROM {{orders_with_customer}} e
