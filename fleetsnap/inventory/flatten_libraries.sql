SELECT doc_id, pos, cluster_id, snapshot_date, kind, first_value ->> '$' AS value, status,
       uri IS NOT NULL AS is_file, bucket <> 'failed' AS exportable
FROM entries
