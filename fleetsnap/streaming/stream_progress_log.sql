WITH followed AS (
    SELECT 'restore' AS origin, request_id, source_cluster, target_cluster FROM restores WHERE outcome = 'submitted'
    UNION ALL
    SELECT 'list', request_id, NULL, cluster_name
    FROM (SELECT request_id, first(target_cluster ORDER BY pos) AS cluster_name FROM library_specs GROUP BY request_id)
    JOIN names USING (cluster_name) WHERE n_named = 1
), seen AS (
    SELECT *, [n_installed || '/' || frozen_tracked || ' have installed',
               n_failed || '/' || frozen_tracked || ' have failed'] AS counts,
           if(frozen_done, counts || ['COMPLETED'] || counts || ['Import Activity Finished'], counts) AS messages
    FROM progress
    QUALIFY coalesce(poll_ts <= min(poll_ts) FILTER (frozen_done) OVER (PARTITION BY run_id), true)
)
SELECT origin, request_id, poll_ts, generate_subscripts(messages, 1)::INT AS line_no, source_cluster, target_cluster,
       unnest(messages) AS message
FROM seen JOIN followed ON run_id = request_id
