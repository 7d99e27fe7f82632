SELECT request_id, target_cluster, if(n_named = 1, named_id, NULL) AS target_cluster_id,
       CASE WHEN n_named IS NULL THEN 'unknown_cluster' WHEN n_named > 1 THEN 'ambiguous_cluster' END AS name_problem
FROM restore_requests LEFT JOIN names ON cluster_name = target_cluster
