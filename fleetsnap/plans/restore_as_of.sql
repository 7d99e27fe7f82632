WITH asked AS (
    SELECT request_id, replace(source_cluster, ' ', '_') AS slug,
           CASE WHEN TRY_CAST(import_date AS DATE)::VARCHAR = import_date AND length(import_date) = 10
               THEN TRY_CAST(import_date AS DATE) END AS asked_day
    FROM restore_requests
)
SELECT request_id,
       CASE WHEN asked_day IS NULL THEN 'bad_date' WHEN path IS NULL THEN 'no_snapshot'
            WHEN snapshot_date = asked_day THEN 'exact' ELSE 'earlier' END AS outcome,
       path AS manifest_path, snapshot_date, (asked_day - snapshot_date)::INT AS age_days, len(items) AS n_entries
FROM asked a LEFT JOIN manifests m ON a.slug = m.slug AND sound AND len(items) > 0 AND snapshot_date <= asked_day
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY snapshot_date DESC) = 1
