WITH markers(turn, event, marker) AS (
    VALUES (1, 'manifest', ' : JSON_EXPORT : '), (2, 'copied', ' : LIBRARY_EXPORT : Library Exported'),
           (3, 'copy_failed', ' : LIBRARY_EXPORT : Library Export Failed'),
           (4, 'library_failed', ' : Export of Jar Failed'),
           (5, 'started', ' : Export of Libraries Started'), (6, 'finished', 'Export of Libraries Finished')
), matched AS (
    SELECT *, substr(message, strpos(message, marker) + length(marker)) AS rest,
           if(contains(rest, '->'), regexp_replace(substr(rest, strpos(rest, '->') + 2), padding, '', 'g'), NULL)
               AS tail
    FROM lines LEFT JOIN markers ON contains(message, marker) WHERE action = 'EXPORT'
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY turn) = 1
)
SELECT line_id, coalesce(event, 'unknown') AS event,
       if(turn < 6, regexp_replace(left(message, strpos(message, marker) - 1), padding, '', 'g'), NULL)
           AS source_cluster,
       if(turn < 3, tail, NULL) AS path, if(turn = 3, tail, NULL) AS error
FROM matched
