WITH lists AS (
    SELECT request_id, first(target_cluster ORDER BY pos) AS target_cluster, count(library_json) AS n,
           '[' || coalesce(string_agg(library_json, ',' ORDER BY pos), '') || ']' AS payload, count(*) - n AS n_rejected
    FROM specs GROUP BY request_id
)
SELECT request_id, target_cluster,
       CASE WHEN n_named IS NULL THEN 'unknown_cluster' WHEN n_named > 1 THEN 'ambiguous_cluster' ELSE 'submitted' END
           AS outcome,
       if(n_named = 1, named_id, NULL) AS target_cluster_id, if(n_named = 1, payload, NULL) AS libraries,
       if(n_named = 1, n, NULL) AS n_libraries, n_rejected
FROM lists LEFT JOIN names ON cluster_name = target_cluster
