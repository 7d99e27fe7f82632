WITH parsed AS (
    SELECT DISTINCT *,
           regexp_extract(message, '^([0-9]{1,9})/([0-9]{1,9}) have (installed|failed)$', ['a', 'b', 'form']) AS m
    FROM import_log
)
SELECT load_id, source_cluster, target_cluster, min(record_timestamp) AS started_at, max(record_timestamp) AS ended_at,
       count(*) FILTER (type <> 'REMOTE_REPO') AS n_files, count(*) FILTER (type = 'REMOTE_REPO') AS n_remote,
       (last(m.a ORDER BY record_timestamp, unique_identifier) FILTER (m.form = 'installed'))::BIGINT AS n_installed,
       (last(m.b ORDER BY record_timestamp, unique_identifier) FILTER (m.form = 'installed'))::BIGINT AS tracked,
       (last(m.a ORDER BY record_timestamp, unique_identifier) FILTER (m.form = 'failed'))::BIGINT AS n_failed
FROM parsed GROUP BY ALL
