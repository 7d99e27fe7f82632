WITH last_polls AS (
    SELECT run_id, max(poll_ts) AS last_poll_ts FROM install_polls GROUP BY ALL
)
SELECT request_id, s.pos, library_json, last_poll_ts,
       if(last_poll_ts IS NULL, 'not_polled', coalesce(arg_max(bucket, p.pos), 'absent')) AS outcome
FROM specs s LEFT JOIN last_polls l ON l.run_id = request_id
LEFT JOIN poll_rows p ON p.run_id = request_id AND poll_ts = last_poll_ts AND library = library_json
WHERE library_json IS NOT NULL GROUP BY request_id, s.pos, library_json, last_poll_ts
