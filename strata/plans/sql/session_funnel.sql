-- Greedy earliest time of each ordered step per session, counted per session date.
WITH e AS (SELECT session_id, event_type, event_timestamp AS ts FROM {{silver_events}} x WHERE event_timestamp IS NOT NULL),
f AS (SELECT session_id, (min(ts) AT TIME ZONE 'UTC')::DATE AS session_date FROM e GROUP BY 1),
s1 AS (SELECT session_id, min(ts) AS t FROM e WHERE event_type = 'page_view' GROUP BY 1),
s2 AS (SELECT e.session_id, min(e.ts) AS t FROM e JOIN s1 USING (session_id)
       WHERE e.event_type = 'product_view' AND e.ts >= s1.t GROUP BY 1),
s3 AS (SELECT e.session_id, min(e.ts) AS t FROM e JOIN s2 USING (session_id)
       WHERE e.event_type = 'add_to_cart' AND e.ts >= s2.t GROUP BY 1),
s4 AS (SELECT e.session_id, min(e.ts) AS t FROM e JOIN s3 USING (session_id)
       WHERE e.event_type = 'checkout' AND e.ts >= s3.t GROUP BY 1),
s5 AS (SELECT e.session_id, min(e.ts) AS t FROM e JOIN s4 USING (session_id)
       WHERE e.event_type = 'purchase' AND e.ts >= s4.t GROUP BY 1),
steps AS (SELECT session_id, 1 AS step_no FROM s1 UNION ALL SELECT session_id, 2 FROM s2
          UNION ALL SELECT session_id, 3 FROM s3 UNION ALL SELECT session_id, 4 FROM s4
          UNION ALL SELECT session_id, 5 FROM s5),
counts AS (SELECT f.session_date, s.step_no, count(*) AS n FROM steps s JOIN f USING (session_id) GROUP BY 1, 2),
names(step_no, event_type) AS (VALUES (1, 'page_view'), (2, 'product_view'), (3, 'add_to_cart'),
                                      (4, 'checkout'), (5, 'purchase')),
grid AS (SELECT d.session_date, n.step_no, n.event_type FROM (SELECT DISTINCT session_date FROM f) d CROSS JOIN names n),
full_ AS (SELECT g.*, coalesce(c.n, 0)::BIGINT AS sessions FROM grid g
          LEFT JOIN counts c ON c.session_date = g.session_date AND c.step_no = g.step_no)
SELECT session_date, step_no::INTEGER AS step_no, event_type, sessions,
       CASE WHEN max(sessions) FILTER (WHERE step_no = 1) OVER (PARTITION BY session_date) > 0
            THEN sessions / max(sessions) FILTER (WHERE step_no = 1) OVER (PARTITION BY session_date) END AS conversion
FROM full_
