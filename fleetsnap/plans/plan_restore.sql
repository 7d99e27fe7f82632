WITH judged AS (
    SELECT e.*, CASE WHEN descriptor IS NULL THEN 'malformed' WHEN uri IS NULL THEN NULL WHEN failed THEN 'not_exported'
                     WHEN b.path IS NULL THEN 'missing_copy'
                     WHEN uri <> first(uri) OVER (PARTITION BY e.path, file_name, failed ORDER BY pos DESC)
                         THEN 'superseded' END AS reject_reason
    FROM manifest_entries e LEFT JOIN backup_files b ON b.path = folder || file_name WHERE library IS NOT NULL
)
SELECT request_id, pos,
       CASE WHEN reject_reason IS NULL
           THEN if(uri IS NULL, descriptor, json_object(coalesce(kind, ''), folder || file_name)::VARCHAR) END
               AS restore_json,
       reject_reason
FROM restores JOIN judged ON path = manifest_path
