WITH periods AS (
    SELECT run_id, cluster_id, min(poll_ts) AS started_at, max(poll_ts) AS ended_at FROM install_polls GROUP BY ALL
)
SELECT a.*, count(*) - 1 AS n_overlapping,
       count(*) FILTER (a.started_at BETWEEN b.started_at AND b.ended_at) - 1 AS n_active_at_start
FROM periods a JOIN periods b ON a.cluster_id = b.cluster_id AND a.started_at <= b.ended_at
    AND b.started_at <= a.ended_at
GROUP BY ALL
