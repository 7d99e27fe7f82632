WITH seen AS (
    SELECT *, [n_installed || '/' || frozen_tracked || ' have installed',
               n_failed || '/' || frozen_tracked || ' have failed'] AS counts,
           if(frozen_done, counts || ['COMPLETED'] || counts || ['Import Activity Finished'], counts) AS messages
    FROM progress
    QUALIFY coalesce(poll_ts <= min(poll_ts) FILTER (frozen_done) OVER (PARTITION BY run_id), true)
)
SELECT run_id, poll_ts, generate_subscripts(messages, 1)::INT AS line_no, unnest(messages) AS message FROM seen
