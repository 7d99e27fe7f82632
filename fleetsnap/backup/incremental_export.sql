WITH files AS (
    SELECT * FROM latest_entries JOIN clusters USING (cluster_id) JOIN source_files USING (uri) WHERE bucket <> 'failed'
    QUALIFY row_number() OVER (PARTITION BY cluster_id, file_name ORDER BY pos DESC) = 1
), bases AS (
    SELECT cluster_id, arg_max(folder, b.snapshot_date) AS base
    FROM latest l JOIN clusters c USING (cluster_id)
    JOIN folder_files b ON slug = replace(c.cluster_name, ' ', '_') AND b.snapshot_date < l.snapshot_date GROUP BY ALL
)
SELECT cluster_id, file_name, uri AS source_uri, b.path AS base_path,
       CASE WHEN b.path IS NULL THEN 'new' WHEN b.content = f.content THEN 'reused' ELSE 'changed' END AS action,
       if(action = 'reused', 0, octet_length(f.content)) AS bytes_copied
FROM files f LEFT JOIN bases USING (cluster_id) LEFT JOIN folder_files b ON b.folder = base AND b.name = file_name
