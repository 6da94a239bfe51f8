WITH e AS (SELECT * FROM {{silver_events}} s WHERE event_timestamp IS NOT NULL),
v AS (SELECT session_id, page_url, min(event_timestamp) AS t FROM e
      WHERE event_type = 'product_view' AND page_url IS NOT NULL GROUP BY ALL),
f AS (SELECT page_url,
             EXISTS (SELECT 1 FROM e WHERE e.session_id = v.session_id AND e.event_type = 'add_to_cart' AND e.event_timestamp >= v.t) AS cart,
             EXISTS (SELECT 1 FROM e WHERE e.session_id = v.session_id AND e.event_type = 'purchase' AND e.event_timestamp >= v.t) AS purchase
      FROM v)
SELECT page_url, count(*) AS view_sessions, count(*) FILTER (WHERE cart) AS cart_sessions,
       count(*) FILTER (WHERE purchase) AS purchase_sessions, count(*) FILTER (WHERE purchase) / count(*) AS conversion
FROM f GROUP BY page_url
