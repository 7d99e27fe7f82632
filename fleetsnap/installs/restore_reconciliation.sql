WITH last_polls AS (
    SELECT run_id, max(poll_ts) AS last_poll_ts FROM install_polls GROUP BY ALL
), submitted AS (
    SELECT request_id, pos, regexp_extract(uri, '^[^:]*') || ':' || folder || replace(file_name, ' ', '_') AS place,
           if(uri IS NULL, descriptor, json_object(kind, place)::VARCHAR) AS library_json
    FROM restores JOIN manifest_entries ON path = manifest_path WHERE outcome = 'submitted' AND descriptor IS NOT NULL
)
SELECT request_id, s.pos, library_json, last_poll_ts,
       if(last_poll_ts IS NULL, 'not_polled', coalesce(arg_max(bucket, p.pos), 'absent')) AS outcome
FROM submitted s LEFT JOIN last_polls l ON l.run_id = request_id
LEFT JOIN poll_rows p ON p.run_id = request_id AND poll_ts = last_poll_ts AND library = library_json
GROUP BY request_id, s.pos, library_json, last_poll_ts
