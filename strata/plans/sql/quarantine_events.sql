SELECT * FROM (
  SELECT event_id, user_id, event_type, page_url, event_timestamp, session_id, source_file, landed_at,
         CASE WHEN event_id IS NULL OR trim(event_id, ' ') = '' THEN 'missing_event_id'
              WHEN user_id IS NULL OR trim(user_id, ' ') = '' THEN 'missing_user_id'
              WHEN NOT coalesce(regexp_full_match(event_timestamp,
                     '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
                   AND try_cast(event_timestamp AS TIMESTAMPTZ) IS NOT NULL, false) THEN 'bad_timestamp'
         END AS reason
  FROM event_feed
) q WHERE reason IS NOT NULL
