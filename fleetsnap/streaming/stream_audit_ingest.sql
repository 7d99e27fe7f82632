SELECT load_id, count(*) FILTER (accepted AND action = 'EXPORT') AS n_export,
       count(*) FILTER (accepted AND action = 'IMPORT') AS n_import, count(*) FILTER (NOT accepted) AS n_quarantined,
       min(record_timestamp) AS first_at, max(record_timestamp) AS last_at,
       bool_or(accepted AND body IN ('Export of Libraries Finished', 'Import Activity Finished')) AS finished
FROM (SELECT *, regexp_replace(message, padding, '', 'g') AS body,
             coalesce(action IN ('EXPORT', 'IMPORT') AND body <> '', false) AS accepted FROM lines)
GROUP BY load_id
