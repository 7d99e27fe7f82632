WITH listed AS (
    SELECT *, replace(cluster_name, ' ', '_') AS slug
    FROM latest_entries JOIN clusters USING (cluster_id) LEFT JOIN source_files USING (uri)
), copies AS (
    SELECT slug, snapshot_date, file_name, last(content ORDER BY cluster_id, pos) AS copied FROM listed
    WHERE bucket <> 'failed' AND content IS NOT NULL AND file_name NOT IN ('', slug || '.json') GROUP BY ALL
), owned AS (
    SELECT * FROM listed QUALIFY cluster_id = max(cluster_id) OVER (PARTITION BY slug, snapshot_date)
)
SELECT cluster_id, snapshot_date, count(*) - count(descriptor) AS n_unusable,
       count(descriptor) - count(uri) AS n_passed,
       count(uri) - count(copied) AS n_absent, count(*) FILTER (copied = content) AS n_intact,
       count(copied) - n_intact AS n_wrong, n_absent + n_wrong = 0 AS restorable
FROM owned LEFT JOIN copies USING (slug, snapshot_date, file_name) GROUP BY cluster_id, snapshot_date
