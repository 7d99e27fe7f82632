SELECT line_id,
       CASE WHEN body = 'INSTALLATION STARTED' THEN 'started' WHEN body = 'COMPLETED' THEN 'completed'
            WHEN body = 'Import Activity Finished' THEN 'finished'
            WHEN regexp_full_match(body, '[0-9]{1,9}/[0-9]{1,9} have (installed|failed)')
                THEN split_part(body, ' ', 3) || '_count'
            WHEN starts_with(body, 'IMPORT_LOCATION : ') AND contains(body, '->') THEN 'location'
            ELSE 'unknown' END AS event,
       if(event = 'location', regexp_replace(split_part(substr(body, 19), '->', 1), padding, '', 'g'), NULL) AS type,
       if(event = 'location', regexp_replace(substr(body, strpos(body, '->') + 2), padding, '', 'g'), NULL) AS path,
       if(ends_with(event, '_count'), regexp_extract(body, '[0-9]+'), NULL)::BIGINT AS n,
       if(ends_with(event, '_count'), regexp_extract(body, '/([0-9]+)', 1), NULL)::BIGINT AS total
FROM (SELECT *, regexp_replace(message, padding, '', 'g') AS body FROM lines WHERE action = 'IMPORT')
