SELECT layer, entity, count(*)::BIGINT AS attempts, count(*) FILTER (WHERE status = 'SUCCESS')::BIGINT AS successes,
       count(*) FILTER (WHERE status = 'FAILED')::BIGINT AS failures,
       count(*) FILTER (WHERE status = 'RUNNING')::BIGINT AS unfinished,
       avg((epoch_us(run_end) - epoch_us(run_start)) / 1000000.0) FILTER (WHERE status = 'SUCCESS' AND run_end IS NOT NULL) AS avg_seconds,
       max((epoch_us(run_end) - epoch_us(run_start)) / 1000000.0) FILTER (WHERE status = 'SUCCESS' AND run_end IS NOT NULL) AS max_seconds,
       max(run_start) FILTER (WHERE status = 'SUCCESS') AS last_success
FROM run_log GROUP BY layer, entity
