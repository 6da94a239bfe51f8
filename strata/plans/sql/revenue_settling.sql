-- Each order's version at the end of a lag, looked up among all its versions that had landed by then.
WITH versions AS (
  SELECT *, (landed_at AT TIME ZONE 'UTC')::DATE AS day,
         (round(amount::VARCHAR::DECIMAL(38,10), 2) * 100)::BIGINT AS cents FROM {{_order_versions}} v
), lags AS (SELECT unnest([1, 2, 3, 7, 14, 28, 99999]) AS lag_days),
asked AS (SELECT DISTINCT order_id, order_date AS sales_date, lag_days FROM versions, lags WHERE order_date IS NOT NULL),
held AS (
  SELECT a.sales_date, a.lag_days, v.order_date, v.status, v.cents,
         row_number() OVER (PARTITION BY a.order_id, a.sales_date, a.lag_days ORDER BY v.landed_at DESC, v.customer_id DESC NULLS LAST,
           v.order_date DESC NULLS LAST, v.product_name DESC NULLS LAST, v.amount DESC NULLS LAST, v.status DESC NULLS LAST) AS rn
  FROM asked a JOIN versions v ON v.order_id = a.order_id AND (a.lag_days = 99999 OR v.day <= a.sales_date + a.lag_days)
), known AS (
  SELECT sales_date, lag_days, sum(cents) AS cents FROM held
  WHERE rn = 1 AND status = 'COMPLETED' AND order_date = sales_date GROUP BY ALL
), days AS (SELECT sales_date, coalesce(max(cents) FILTER (lag_days = 99999), 0) AS final FROM known GROUP BY sales_date)
SELECT d.sales_date, l.lag_days::INTEGER AS lag_days, (coalesce(k.cents, 0) * 0.01)::DECIMAL(18,2) AS known_revenue,
       (d.final * 0.01)::DECIMAL(18,2) AS final_revenue, CASE WHEN d.final > 0 THEN coalesce(k.cents, 0) / d.final END AS known_share
FROM days d JOIN lags l ON l.lag_days < 99999 LEFT JOIN known k ON k.sales_date = d.sales_date AND k.lag_days = l.lag_days
WHERE d.sales_date + l.lag_days <= (SELECT max(landed_at AT TIME ZONE 'UTC')::DATE FROM order_feed)
