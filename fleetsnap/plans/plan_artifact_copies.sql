WITH claims AS (
    SELECT cluster_id, snapshot_date, pos, uri AS src,
           '/backup/' || replace(cluster_name, ' ', '_') || '/' || snapshot_date || '/' || file_name AS dest,
           octet_length(content) AS size_bytes
    FROM snapshot_entries JOIN clusters USING (cluster_id) LEFT JOIN source_files USING (uri)
    WHERE uri IS NOT NULL AND bucket <> 'failed'
)
SELECT *, CASE WHEN size_bytes IS NULL THEN 'missing_source' WHEN row_number() OVER rivals = 1 THEN 'copy'
               WHEN src = first(src) OVER rivals THEN 'duplicate' ELSE 'superseded' END AS outcome
FROM claims WINDOW rivals AS (PARTITION BY dest, size_bytes IS NULL ORDER BY cluster_id DESC, pos DESC)
