SELECT run_id, to_timestamp(epoch_us(poll_ts) // 10000000 * 10) AS window_start, min(poll_ts) AS first_poll_ts,
       count(*) AS n, count(*) FILTER (bucket = 'pending') AS n_pending,
       count(*) FILTER (bucket = 'installed') AS n_installed, count(*) FILTER (bucket = 'failed') AS n_failed,
       count(*) FILTER (bucket = 'other') AS n_other, n - n_other AS tracked, n_pending = 0 AS done
FROM poll_rows GROUP BY run_id, window_start
