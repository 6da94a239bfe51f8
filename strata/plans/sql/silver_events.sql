-- One row per event_id: the latest landed cleaned version (ties: greatest values).
SELECT event_id, user_id, event_type, page_url, event_timestamp, session_id, app_version, context,
       'silver' AS _layer, current_timestamp::TIMESTAMP AS _silver_timestamp
FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY landed_at DESC,
           user_id DESC NULLS LAST, event_type DESC NULLS LAST, page_url DESC NULLS LAST,
           event_timestamp DESC NULLS LAST, session_id DESC NULLS LAST, app_version DESC NULLS LAST,
           context.locale DESC NULLS LAST, context.referrer DESC NULLS LAST, (context IS NULL)) AS rn
  FROM {{_event_versions}} ev
) r WHERE rn = 1
