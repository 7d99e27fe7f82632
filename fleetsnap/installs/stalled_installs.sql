WITH waits AS (
    SELECT DISTINCT run_id, poll_ts, library FROM poll_rows WHERE bucket = 'pending' AND library IS NOT NULL
), waiting AS (
    SELECT run_id, library FROM waits
    JOIN (SELECT run_id, max(poll_ts) AS poll_ts FROM poll_counts GROUP BY ALL) USING (run_id, poll_ts)
), breaks AS (
    SELECT run_id, library, max(poll_ts) AS last_break
    FROM waiting JOIN poll_counts USING (run_id) ANTI JOIN waits USING (run_id, poll_ts, library) GROUP BY ALL
)
SELECT run_id, library, min(poll_ts) AS pending_since, max(poll_ts) AS last_poll_ts, count(*) AS n_polls,
       (epoch_us(last_poll_ts) - epoch_us(pending_since)) / 1e6 AS pending_seconds
FROM waiting JOIN waits USING (run_id, library) LEFT JOIN breaks USING (run_id, library)
WHERE last_break IS NULL OR poll_ts > last_break GROUP BY run_id, library HAVING pending_seconds >= 120
