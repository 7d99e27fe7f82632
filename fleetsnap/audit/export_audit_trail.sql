WITH runs AS (
    SELECT DISTINCT snapshot_date FROM status_docs
), visits AS (
    SELECT *, replace(cluster_name, ' ', '_') AS slug, '/backup/' || slug || '/' || snapshot_date || '/' AS folder
    FROM runs, clusters
)
SELECT snapshot_date AS export_date, cluster_id, 1 AS step, NULL::INT AS pos,
       cluster_name || ' : Export of Libraries Started' AS message, NULL::VARCHAR AS detail
FROM visits
UNION ALL
SELECT snapshot_date, cluster_id, 2, NULL,
       slug || ' : JSON_EXPORT : Json Exported to -> ' || folder || slug || '.json', NULL
FROM visits JOIN snapshots USING (cluster_id, snapshot_date) WHERE len(library_statuses) > 0
UNION ALL
SELECT snapshot_date, cluster_id, 3, pos,
       cluster_name || CASE WHEN bucket = 'failed' THEN ' : Export of Jar Failed with reason:'
                            WHEN content IS NULL THEN ' : LIBRARY_EXPORT : Library Export Failed becuase of ->'
                            ELSE ' : LIBRARY_EXPORT : Library Exported to -> ' || folder || file_name END,
       CASE WHEN bucket = 'failed' THEN nullif(list_aggregate(messages, 'string_agg', chr(10)), '')
            WHEN content IS NULL THEN 'no readable file at ' || uri END
FROM visits JOIN snapshot_entries USING (cluster_id, snapshot_date) LEFT JOIN source_files USING (uri)
WHERE bucket = 'failed' OR uri IS NOT NULL
UNION ALL
SELECT snapshot_date, NULL, 4, NULL, 'Export of Libraries Finished', NULL FROM runs
