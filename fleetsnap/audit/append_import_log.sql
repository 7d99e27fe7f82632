SELECT line_id, md5('line ' || line_id) AS unique_identifier, record_timestamp,
       source_arg AS source_cluster, target_arg AS target_cluster,
       if(TRY_CAST(date_arg AS DATE)::VARCHAR = date_arg AND length(date_arg) = 10, TRY_CAST(date_arg AS DATE),
          make_timestamp(epoch_us(record_timestamp))::DATE) AS import_date,
       regexp_replace(replace(pieces[2], ':', ''), padding, '', 'g') AS path,
       if(path IS NULL, NULL, regexp_replace(replace(pieces[1], ':', ''), padding, '', 'g')) AS type,
       regexp_replace(l.message, spaces || '$', '') AS message, load_id, action
FROM (SELECT *, string_split(string_split(message, 'IMPORT_LOCATION')[2], '->') AS pieces FROM lines) l
WHERE action = 'IMPORT' AND l.message IS NOT NULL
