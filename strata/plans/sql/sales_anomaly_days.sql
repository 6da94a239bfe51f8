WITH d AS (SELECT sales_date, total_revenue FROM {{daily_sales}} x),
w AS (SELECT a.sales_date, a.total_revenue AS revenue, list(b.total_revenue::DOUBLE) AS vals
      FROM d a JOIN d b ON b.sales_date BETWEEN a.sales_date - INTERVAL 28 DAY AND a.sales_date - INTERVAL 1 DAY
      GROUP BY 1, 2),
m AS (SELECT *, list_aggregate(vals, 'median') AS baseline FROM w WHERE len(vals) >= 14),
r AS (SELECT *, list_aggregate(list_transform(vals, lambda x: abs(x - baseline)), 'median') AS mad FROM m)
SELECT sales_date, revenue, baseline, mad, (revenue::DOUBLE - baseline) / mad AS score
FROM r WHERE mad > 0 AND abs(revenue::DOUBLE - baseline) > 3 * mad
