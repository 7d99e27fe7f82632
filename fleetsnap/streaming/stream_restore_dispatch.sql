SELECT request_id, outcome, target_cluster_id, manifest_path, count(descriptor) AS n_libraries
FROM restores LEFT JOIN manifest_entries ON path = manifest_path WHERE outcome = 'submitted' GROUP BY ALL
UNION ALL
SELECT request_id, outcome, NULL, NULL, NULL FROM restores WHERE outcome <> 'submitted'
