WITH v AS (SELECT page_url FROM {{silver_events}} s WHERE event_type = 'product_view' AND page_url IS NOT NULL)
SELECT page_url, count(*)::BIGINT AS approx_views FROM v GROUP BY page_url
HAVING count(*) >= 0.01 * (SELECT count(*) FROM v)
