SELECT slug, snapshot_date,
       CASE WHEN snapshot_date = (SELECT max(m.snapshot_date) FROM manifests m WHERE sound AND m.slug = f.slug)
                THEN 'keep_latest'
            WHEN max(snapshot_date) OVER () - snapshot_date < 7 THEN 'keep_recent'
            WHEN EXISTS (FROM restore_requests
                         WHERE replace(source_cluster, ' ', '_') = f.slug AND import_date = f.snapshot_date::VARCHAR)
                THEN 'keep_requested'
            ELSE 'delete' END AS decision,
       n_files, n_bytes
FROM (SELECT slug, snapshot_date, count(*) AS n_files, sum(octet_length(content))::BIGINT AS n_bytes
      FROM folder_files GROUP BY ALL) f
