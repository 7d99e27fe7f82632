WITH usable AS (
    SELECT e.path, pos, if(uri IS NULL, descriptor, json_object(coalesce(kind, ''), b.path)::VARCHAR) AS item
    FROM manifest_entries e LEFT JOIN backup_files b ON b.path = folder || file_name
    QUALIFY uri IS NULL OR (NOT failed AND b.path IS NOT NULL
                            AND uri = first(uri) OVER (PARTITION BY e.path, file_name, failed ORDER BY pos DESC))
)
SELECT request_id, outcome, target_cluster_id,
       '[' || coalesce(string_agg(item, ',' ORDER BY pos), '') || ']' AS libraries, count(item) AS n_libraries
FROM restores LEFT JOIN usable ON path = manifest_path WHERE outcome = 'submitted'
GROUP BY request_id, outcome, target_cluster_id
UNION ALL
SELECT request_id, outcome, NULL, NULL, NULL FROM restores WHERE outcome <> 'submitted'
