WITH backups AS (
    SELECT c.cluster_id, max(snapshot_date) AS last_backup_date, arg_max(path, snapshot_date) AS manifest_path
    FROM clusters c LEFT JOIN manifests m
        ON sound AND m.cluster_id = c.cluster_id AND slug = replace(cluster_name, ' ', '_')
    GROUP BY ALL
)
SELECT b.cluster_id, last_backup_date, count(DISTINCT e.descriptor) AS n_libraries,
       n_libraries - count(DISTINCT m.descriptor) AS n_unsaved,
       CASE WHEN n_libraries = 0 THEN 'empty' WHEN last_backup_date IS NULL THEN 'never_saved'
            WHEN n_unsaved > 0 THEN 'stale' ELSE 'current' END AS state
FROM backups b LEFT JOIN latest_entries e ON e.cluster_id = b.cluster_id
LEFT JOIN manifest_entries m ON m.path = manifest_path AND m.descriptor = e.descriptor
GROUP BY b.cluster_id, last_backup_date
