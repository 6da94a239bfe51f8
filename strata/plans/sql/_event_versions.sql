-- Cleaned, filtered event rows with their landing time (every version kept).
SELECT * FROM (
  SELECT trim(event_id, ' ') AS event_id,
         trim(user_id, ' ') AS user_id,
         lower(trim(event_type, ' ')) AS event_type,
         replace(page_url, ' ', '') AS page_url,
         CASE WHEN regexp_full_match(event_timestamp,
                   '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
              THEN try_cast(event_timestamp AS TIMESTAMPTZ) END AS event_timestamp,
         session_id, app_version, context, landed_at
  FROM event_feed
) v
WHERE event_id IS NOT NULL AND event_id <> '' AND user_id IS NOT NULL AND user_id <> ''
