SELECT *, row_number() OVER (PARTITION BY origin, load_id ORDER BY record_timestamp, unique_identifier) AS line_no
FROM (SELECT 'export_log' AS origin, * RENAME (export_date AS snapshot_date) FROM export_log
      UNION SELECT 'import_log', * FROM import_log)
