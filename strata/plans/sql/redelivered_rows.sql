WITH e AS (SELECT * REPLACE (trim(event_id, ' ') AS event_id) FROM event_feed
           WHERE event_id IS NOT NULL AND trim(event_id, ' ') <> ''),
fi AS (SELECT event_id, min(landed_at) AS m FROM e GROUP BY 1),
fr AS (SELECT event_id, user_id, event_type, page_url, event_timestamp, session_id, app_version, context,
              min(landed_at) AS m
       FROM e GROUP BY event_id, user_id, event_type, page_url, event_timestamp, session_id, app_version, context)
SELECT e.source_file, min(e.landed_at) AS landed_at, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE e.landed_at > fi.m)::BIGINT AS seen_before,
       count(*) FILTER (WHERE e.landed_at > fr.m)::BIGINT AS exact_repeats
FROM e JOIN fi ON e.event_id = fi.event_id
JOIN fr ON e.event_id = fr.event_id AND e.user_id IS NOT DISTINCT FROM fr.user_id
       AND e.event_type IS NOT DISTINCT FROM fr.event_type AND e.page_url IS NOT DISTINCT FROM fr.page_url
       AND e.event_timestamp IS NOT DISTINCT FROM fr.event_timestamp AND e.session_id IS NOT DISTINCT FROM fr.session_id
       AND e.app_version IS NOT DISTINCT FROM fr.app_version AND e.context IS NOT DISTINCT FROM fr.context
GROUP BY e.source_file
