WITH failures AS (
    SELECT * FROM last_entries SEMI JOIN snapshots USING (doc_id) WHERE bucket = 'failed'
), newest AS (
    SELECT cluster_id, max(snapshot_date) AS snapshot_date FROM snapshots GROUP BY ALL
), failing AS (
    SELECT cluster_id, library, list_aggregate(messages, 'string_agg', chr(10)) AS reason
    FROM failures JOIN newest USING (cluster_id, snapshot_date)
), breaks AS (
    SELECT cluster_id, library, max(snapshot_date) AS last_good
    FROM failing JOIN snapshots USING (cluster_id) ANTI JOIN failures USING (doc_id, library) GROUP BY ALL
)
SELECT cluster_id, library, reason, min(snapshot_date) AS failing_since, count(*) AS n_snapshots
FROM failing JOIN failures USING (cluster_id, library) LEFT JOIN breaks USING (cluster_id, library)
WHERE last_good IS NULL OR snapshot_date > last_good GROUP BY ALL
