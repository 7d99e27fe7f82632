SELECT '/backup/' || slug || '/' || snapshot_date || '/' || file_name AS path, cluster_id, uri AS source_uri,
       NULL::VARCHAR AS error
FROM latest_entries JOIN (SELECT cluster_id, replace(cluster_name, ' ', '_') AS slug FROM clusters) USING (cluster_id)
JOIN source_files USING (uri) WHERE bucket <> 'failed' AND file_name NOT IN ('', slug || '.json')
QUALIFY row_number() OVER (PARTITION BY path ORDER BY cluster_id DESC, pos DESC) = 1
