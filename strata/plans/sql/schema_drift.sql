WITH p AS (
  SELECT 'event_id' AS field, landed_at, source_file FROM event_feed WHERE event_id IS NOT NULL
  UNION ALL SELECT 'user_id', landed_at, source_file FROM event_feed WHERE user_id IS NOT NULL
  UNION ALL SELECT 'event_type', landed_at, source_file FROM event_feed WHERE event_type IS NOT NULL
  UNION ALL SELECT 'page_url', landed_at, source_file FROM event_feed WHERE page_url IS NOT NULL
  UNION ALL SELECT 'event_timestamp', landed_at, source_file FROM event_feed WHERE event_timestamp IS NOT NULL
  UNION ALL SELECT 'session_id', landed_at, source_file FROM event_feed WHERE session_id IS NOT NULL
  UNION ALL SELECT 'app_version', landed_at, source_file FROM event_feed WHERE app_version IS NOT NULL
  UNION ALL SELECT 'context', landed_at, source_file FROM event_feed WHERE context IS NOT NULL
  UNION ALL SELECT 'context.locale', landed_at, source_file FROM event_feed WHERE context.locale IS NOT NULL
  UNION ALL SELECT 'context.referrer', landed_at, source_file FROM event_feed WHERE context.referrer IS NOT NULL)
SELECT field, min(landed_at) AS first_landed, max(landed_at) AS last_landed,
       count(DISTINCT source_file)::BIGINT AS files, count(*)::BIGINT AS rows
FROM p GROUP BY field
