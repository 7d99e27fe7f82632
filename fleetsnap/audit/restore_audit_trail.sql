SELECT request_id, 1 AS step, NULL::INT AS pos, source_cluster, target_cluster,
       TRY_CAST(import_date AS DATE) AS import_date, NULL::VARCHAR AS type, 'INSTALLATION STARTED' AS message
FROM restores WHERE outcome = 'submitted'
UNION ALL
SELECT request_id, 2, pos, source_cluster, target_cluster, snapshot_date, if(uri IS NULL, 'REMOTE_REPO', kind) AS type,
       'IMPORT_LOCATION : ' || type || '->'
           || coalesce(regexp_extract(uri, '^[^:]*') || ':' || folder || replace(file_name, ' ', '_'), descriptor)
FROM restores JOIN manifest_entries ON path = manifest_path WHERE outcome = 'submitted' AND descriptor IS NOT NULL
