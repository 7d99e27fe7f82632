WITH held AS (
    SELECT DISTINCT cluster_id, library, snapshot_date FROM snapshot_entries WHERE library IS NOT NULL
), lacked AS (
    SELECT cluster_id, library, snapshot_date FROM (SELECT DISTINCT cluster_id, library FROM held)
    JOIN snapshots USING (cluster_id) EXCEPT SELECT * FROM held
)
SELECT h.cluster_id, h.library, min(h.snapshot_date) AS valid_from, l.snapshot_date AS valid_to, count(*) AS n_snapshots
FROM held h ASOF LEFT JOIN lacked l
    ON h.cluster_id = l.cluster_id AND h.library = l.library AND h.snapshot_date < l.snapshot_date
GROUP BY ALL
