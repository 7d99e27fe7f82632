WITH steps AS (
    SELECT cluster_id, snapshot_date, doc_id, lag(doc_id) OVER days AS previous_id,
           lag(snapshot_date) OVER days AS previous_date
    FROM snapshots WINDOW days AS (PARTITION BY cluster_id ORDER BY snapshot_date) QUALIFY previous_id IS NOT NULL
), earlier AS (
    SELECT s.cluster_id, s.snapshot_date, library, previous_date, bucket AS old_bucket
    FROM steps s JOIN last_entries e ON e.doc_id = s.previous_id
), later AS (
    SELECT s.cluster_id, s.snapshot_date, library, previous_date, bucket AS new_bucket
    FROM steps s JOIN last_entries e USING (doc_id)
)
SELECT cluster_id, snapshot_date, library, previous_date,
       CASE WHEN old_bucket IS NULL THEN 'added' WHEN new_bucket IS NULL THEN 'removed' ELSE 'status_changed' END
           AS change,
       old_bucket, new_bucket
FROM earlier FULL JOIN later USING (cluster_id, snapshot_date, library, previous_date)
WHERE old_bucket IS DISTINCT FROM new_bucket
