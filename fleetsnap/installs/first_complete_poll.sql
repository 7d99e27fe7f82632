WITH runs AS (
    SELECT run_id, min(poll_ts) AS started_at, min(poll_ts) FILTER (done) AS completed_at,
           coalesce(completed_at, max(poll_ts)) AS closed_at
    FROM progress GROUP BY run_id
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY poll_ts) AS n_polls FROM progress
)
SELECT run_id, started_at, completed_at, n_polls, n_installed, n_failed, n_other, n_pending,
       (epoch_us(closed_at) - epoch_us(started_at)) / 1e6 AS elapsed_seconds
FROM runs JOIN numbered USING (run_id) WHERE poll_ts = closed_at
