SELECT claimed AS path, count(*) AS n_claims, max(record_timestamp) AS last_logged_at, content IS NOT NULL AS present,
       octet_length(content) AS size_bytes
FROM (SELECT DISTINCT unique_identifier, record_timestamp,
             regexp_extract(message, '(?s)Exported to -> (.*)', 1) AS claimed
      FROM export_log WHERE contains(message, 'Exported to -> '))
LEFT JOIN backup_files b ON b.path = claimed GROUP BY ALL
