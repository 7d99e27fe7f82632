WITH requests AS (
    SELECT *, make_timestamp(epoch_us(requested_at))::DATE AS snapshot_date FROM export_requests
), asked AS (
    SELECT export_id, snapshot_date, cluster_name, if(n_named = 1, named_id, NULL) AS cluster_id, n_named
    FROM (SELECT DISTINCT export_id, snapshot_date, unnest(cluster_names) AS cluster_name FROM requests)
    LEFT JOIN names USING (cluster_name) WHERE cluster_name IS NOT NULL
    UNION ALL
    SELECT export_id, snapshot_date, cluster_name, cluster_id, 1 FROM requests, clusters
    WHERE coalesce(len(cluster_names), 0) = 0
), saved AS (
    SELECT cluster_id, snapshot_date, count(*) FILTER (bucket = 'failed') AS n_failed,
           count(content) FILTER (bucket <> 'failed') AS n_copied,
           count(uri) FILTER (bucket <> 'failed') - n_copied AS n_missing
    FROM snapshot_entries LEFT JOIN source_files USING (uri) GROUP BY cluster_id, snapshot_date
)
SELECT export_id, cluster_name, cluster_id,
       CASE WHEN n_named IS NULL THEN 'unknown_cluster' WHEN n_named > 1 THEN 'ambiguous_cluster'
            WHEN n_failed IS NULL THEN 'no_libraries' ELSE 'exported' END AS outcome,
       if(outcome = 'exported',
          format('/backup/{0}/{1}/{0}.json', replace(cluster_name, ' ', '_'), snapshot_date), NULL) AS manifest_path,
       n_failed, n_copied, n_missing
FROM asked LEFT JOIN saved USING (cluster_id, snapshot_date)
