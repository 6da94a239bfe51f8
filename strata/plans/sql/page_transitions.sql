WITH p AS (SELECT session_id, page_url AS from_page,
                  lead(page_url) OVER (PARTITION BY session_id ORDER BY event_timestamp, event_id) AS to_page
           FROM {{silver_events}} s WHERE event_timestamp IS NOT NULL AND page_url IS NOT NULL)
SELECT from_page, to_page, count(*)::BIGINT AS transitions, count(DISTINCT session_id)::BIGINT AS sessions
FROM p WHERE to_page IS NOT NULL GROUP BY 1, 2
