SELECT export_id, cluster_name, if(n_named = 1, named_id, NULL) AS cluster_id,
       CASE WHEN n_named IS NULL THEN 'unknown_cluster' WHEN n_named > 1 THEN 'ambiguous_cluster' END AS name_problem
FROM (SELECT DISTINCT export_id, unnest(cluster_names) AS cluster_name FROM export_requests)
LEFT JOIN names USING (cluster_name) WHERE cluster_name IS NOT NULL
UNION ALL
SELECT export_id, cluster_name, cluster_id, NULL FROM export_requests, clusters
WHERE coalesce(len(cluster_names), 0) = 0
