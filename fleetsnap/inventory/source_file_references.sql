WITH listed AS (
    SELECT uri, count(DISTINCT cluster_id) AS n, count(DISTINCT cluster_id) FILTER (bucket = 'failed') AS failing
    FROM latest_entries WHERE uri IS NOT NULL GROUP BY uri
)
SELECT uri, CASE WHEN content IS NULL THEN 'dangling' WHEN n IS NULL THEN 'unused' ELSE 'used' END AS state,
       coalesce(n, 0) AS n_clusters, coalesce(failing, 0) AS n_failing, octet_length(content) AS size_bytes
FROM listed FULL JOIN source_files USING (uri)
