WITH due AS (
    SELECT path, arg_max(uri, pos) AS source_uri FROM due_entries GROUP BY ALL
), paths AS (
    SELECT path, content, source_uri FROM backup_files FULL JOIN due USING (path)
)
SELECT p.path,
       CASE WHEN p.content IS NULL THEN 'missing' WHEN f.path IS NULL THEN 'stray' WHEN sound THEN 'manifest'
            WHEN NOT sound THEN 'corrupt_manifest' WHEN source_uri IS NULL THEN 'orphan'
            WHEN uri IS NULL THEN 'unverified'
            WHEN p.content = s.content THEN 'intact' ELSE 'differs' END AS finding,
       source_uri, octet_length(p.content) AS size_bytes
FROM paths p LEFT JOIN folder_files f ON f.path = p.path LEFT JOIN manifests m ON m.path = p.path
LEFT JOIN source_files s ON uri = source_uri
