SELECT ['day_kind', 'day', 'kind', 'total'][grouping(snapshot_date, kind) + 1] AS level, snapshot_date, kind,
       count(*) AS n_entries, count(*) FILTER (bucket = 'pending') AS n_pending,
       count(*) FILTER (bucket = 'installed') AS n_installed, count(*) FILTER (bucket = 'failed') AS n_failed,
       count(*) FILTER (bucket = 'other') AS n_other, count(uri) AS n_files, count(DISTINCT cluster_id) AS n_clusters
FROM snapshot_entries GROUP BY CUBE (snapshot_date, kind) HAVING count(*) > 0
