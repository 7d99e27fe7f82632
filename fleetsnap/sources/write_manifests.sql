SELECT cluster_id, snapshot_date, doc_id, cluster_name, len(library_statuses) AS n_entries,
       len(list_filter(library_statuses, lambda e: lower(e.status) = 'failed')) AS n_failed,
       array_to_string(list_transform(library_statuses, lambda e: coalesce(e.library, '')), chr(10)) AS libraries
FROM documents WHERE len(library_statuses) > 0
QUALIFY row_number() OVER (PARTITION BY cluster_id, snapshot_date ORDER BY fetched_at DESC, doc_id DESC) = 1
