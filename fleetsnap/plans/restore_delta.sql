WITH timed AS (
    SELECT request_id, manifest_path, doc_id AS target_doc_id
    FROM restores LEFT JOIN documents ON cluster_id = target_cluster_id AND fetched_at <= requested_at
    WHERE outcome = 'submitted'
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC, doc_id DESC) = 1
), sides AS (
    SELECT request_id, target_doc_id, coalesce(kind || '/' || file_name, descriptor) AS library_key, 'missing' AS side
    FROM timed JOIN manifest_entries ON path = manifest_path
    UNION
    SELECT request_id, target_doc_id, coalesce(kind || '/' || file_name, descriptor), 'extra'
    FROM timed JOIN entries ON doc_id = target_doc_id
)
SELECT request_id, library_key, if(count(*) = 2, 'present', min(side)) AS state, target_doc_id
FROM sides WHERE library_key IS NOT NULL GROUP BY request_id, library_key, target_doc_id
