WITH p AS (SELECT (event_timestamp AT TIME ZONE 'UTC')::DATE AS event_date, page_url, count(*)::BIGINT AS views,
                  count(DISTINCT user_id)::BIGINT AS viewers
           FROM {{silver_events}} s
           WHERE event_type = 'product_view' AND event_timestamp IS NOT NULL AND page_url IS NOT NULL GROUP BY 1, 2)
SELECT event_date, rank::INTEGER AS rank, page_url, views, viewers FROM (
  SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY views DESC, page_url) AS rank FROM p) r
WHERE rank <= 10
