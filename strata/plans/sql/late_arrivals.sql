WITH o AS (SELECT 'orders' AS feed, (landed_at AT TIME ZONE 'UTC')::DATE AS landing_date,
                  epoch_us(landed_at) - epoch_us(try_strptime(order_date, '%Y-%m-%d')::DATE::TIMESTAMP) AS d
           FROM order_feed WHERE regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}')),
e AS (SELECT 'events' AS feed, (landed_at AT TIME ZONE 'UTC')::DATE AS landing_date,
             epoch_us(landed_at) - epoch_us(try_cast(event_timestamp AS TIMESTAMPTZ)) AS d
      FROM event_feed WHERE regexp_full_match(event_timestamp,
                   '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')),
a AS (SELECT * FROM o UNION ALL SELECT * FROM e)
SELECT feed, landing_date, count(*)::BIGINT AS rows, count(*) FILTER (WHERE d > CASE feed WHEN 'orders' THEN 48 ELSE 24 END * 3600000000)::BIGINT AS late_rows,
       floor(max(d) / 3600000000)::BIGINT AS max_delay_hours
FROM a WHERE d IS NOT NULL GROUP BY 1, 2
