SELECT load_id, min(record_timestamp) AS started_at, max(record_timestamp) AS ended_at, count(*) AS n_rows,
       count(*) FILTER (contains(message, 'Export of Libraries Started')) AS n_clusters,
       count(*) FILTER (contains(message, 'Json Exported to')) AS n_manifests,
       count(*) FILTER (contains(message, 'Library Exported to')) AS n_copied,
       count(*) FILTER (contains(message, 'Library Export Failed')) AS n_copy_failed,
       count(*) FILTER (contains(message, 'Export of Jar Failed')) AS n_library_failed,
       n_copied / nullif(n_copied + n_copy_failed, 0) AS copy_success_rate
FROM (SELECT DISTINCT * FROM export_log) GROUP BY load_id
