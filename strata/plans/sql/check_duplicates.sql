SELECT 'order_feed' AS table_name, count(*)::BIGINT AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT order_id FROM order_feed))::BIGINT AS distinct_keys,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id FROM order_feed)))::BIGINT AS duplicate_rows,
       count(*) = (SELECT count(*) FROM (SELECT DISTINCT order_id FROM order_feed)) AS passed
FROM order_feed
UNION ALL
SELECT 'event_feed', count(*)::BIGINT, (SELECT count(*) FROM (SELECT DISTINCT event_id FROM event_feed))::BIGINT,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT event_id FROM event_feed)))::BIGINT,
       count(*) = (SELECT count(*) FROM (SELECT DISTINCT event_id FROM event_feed))
FROM event_feed
