SELECT row_number() OVER (ORDER BY event_count DESC, event_type NULLS LAST)::INTEGER AS rank, event_type, event_count,
       unique_users
FROM {{event_funnel}} f ORDER BY event_count DESC, event_type NULLS LAST LIMIT 3
