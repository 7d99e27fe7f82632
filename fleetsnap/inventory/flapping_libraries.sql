SELECT cluster_id, library, count(*) AS n_observations, count(*) FILTER (bucket = 'failed') AS n_failed,
       count(*) FILTER (flip) AS n_flips, max(fetched_at) FILTER (flip) AS last_flip_at,
       last(bucket ORDER BY fetched_at, doc_id) AS last_bucket
FROM (SELECT *, bucket <> lag(bucket) OVER (PARTITION BY cluster_id, library ORDER BY fetched_at, doc_id) AS flip
      FROM last_entries WHERE bucket IN ('installed', 'failed'))
GROUP BY ALL HAVING n_flips >= 2
