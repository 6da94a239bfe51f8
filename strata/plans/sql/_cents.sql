-- Silver orders with each amount rounded half-up to whole cents.
SELECT *, (round(amount::VARCHAR::DECIMAL(38,10), 2) * 100)::BIGINT AS cents FROM {{silver_orders}} s
