SELECT cluster_id, len(libraries) AS n_libraries, min(cluster_id) OVER (PARTITION BY libraries) AS group_id,
       count(*) OVER (PARTITION BY libraries) AS group_size
FROM (SELECT cluster_id, list(library ORDER BY library) AS libraries FROM current_libraries GROUP BY ALL)
