-- Searches by term, and those without a product view before the session's next search.
WITH steps AS (
  SELECT session_id, event_id, event_timestamp, event_type,
         nullif(replace(lower(url_decode(replace(regexp_extract('&' || split_part(substr(page_url, 9), '#', 1), '&q=([^&]*)', 1), '+', ' '))), ' ', ''), '') AS q,
         CASE WHEN starts_with(page_url, '/search?') THEN q END AS term
  FROM {{silver_events}} s WHERE event_timestamp IS NOT NULL
), numbered AS (
  SELECT *, count(term) OVER (PARTITION BY session_id ORDER BY event_timestamp, event_id) AS search_no FROM steps
), searches AS (
  SELECT session_id, search_no, max(term) AS term, bool_or(term IS NULL AND event_type = 'product_view') AS answered
  FROM numbered WHERE search_no > 0 GROUP BY ALL
)
SELECT term AS search_term, count(*) AS searches, count(DISTINCT session_id) AS sessions,
       count(*) FILTER (answered IS NOT TRUE) AS unanswered, count(*) FILTER (answered IS NOT TRUE) / count(*) AS unanswered_share
FROM searches GROUP BY term
