SELECT layer, trim(split_part(error_message, ':', 1), ' ') AS error_class, count(*)::BIGINT AS failures,
       min(run_start) AS first_seen, max(run_start) AS last_seen
FROM run_log WHERE status = 'FAILED' GROUP BY 1, 2
