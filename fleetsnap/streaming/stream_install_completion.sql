SELECT run_id, if(frozen_done, 'completed', 'waiting') AS state, poll_ts AS as_of, n_installed, n_failed,
       frozen_tracked AS tracked
FROM progress WINDOW run AS (PARTITION BY run_id)
QUALIFY poll_ts = coalesce(min(poll_ts) FILTER (frozen_done) OVER run, max(poll_ts) OVER run)
