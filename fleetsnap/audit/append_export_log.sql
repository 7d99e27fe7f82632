SELECT line_id, md5('line ' || line_id) AS unique_identifier, record_timestamp,
       if(contains(l.message, ':'), regexp_replace(split_part(l.message, ':', 1), padding, '', 'g'), NULL)
           AS source_cluster,
       NULL::VARCHAR AS target_cluster, make_timestamp(epoch_us(load_id))::DATE AS export_date,
       string_split(l.message, '->')[2] AS path,
       CASE WHEN path IS NULL THEN NULL WHEN contains(l.message, 'JSON_EXPORT') THEN 'JSON'
            WHEN contains(l.message, 'LIBRARY_EXPORT') THEN 'LIBRARY' END AS type,
       regexp_replace(l.message, spaces || '$', '') AS message, load_id, action
FROM lines l WHERE action = 'EXPORT' AND l.message IS NOT NULL
