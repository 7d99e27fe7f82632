WITH lost AS (
    SELECT uri, count(DISTINCT cluster_id) AS n_clusters FROM latest_entries ANTI JOIN source_files USING (uri)
    WHERE uri IS NOT NULL GROUP BY ALL
), offers AS (
    SELECT * FROM due_entries JOIN backup_files USING (path)
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY pos DESC) = 1
)
SELECT uri, n_clusters, path AS backup_path, snapshot_date, sha256(content) AS sha256
FROM lost LEFT JOIN offers USING (uri)
QUALIFY row_number() OVER (PARTITION BY uri ORDER BY snapshot_date DESC, path) = 1
