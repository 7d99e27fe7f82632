SELECT run_id, library, first(cluster_id ORDER BY poll_ts, pos) FILTER (bucket = 'failed') AS cluster_id,
       min(poll_ts) AS first_seen_at, min(poll_ts) FILTER (bucket = 'failed') AS failed_at
FROM poll_rows WHERE library IS NOT NULL GROUP BY run_id, library
HAVING first(bucket ORDER BY poll_ts, pos) <> 'failed' AND failed_at IS NOT NULL
