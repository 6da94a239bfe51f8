SELECT n AS column_name, n IN (SELECT column_name FROM (DESCRIBE event_feed)) AS present
FROM (VALUES ('event_id'), ('user_id'), ('event_type'), ('page_url'), ('event_timestamp'), ('session_id'),
             ('device'), ('Event_Type')) t(n)
