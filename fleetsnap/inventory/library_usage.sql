SELECT library, kind, count(DISTINCT cluster_id) AS n_clusters,
       count(DISTINCT cluster_id) FILTER (bucket = 'failed') AS n_failing,
       n_clusters / (SELECT count(DISTINCT cluster_id) FROM status_docs) AS fleet_share,
       rank() OVER (PARTITION BY kind ORDER BY n_clusters DESC) AS kind_rank
FROM latest_entries WHERE descriptor IS NOT NULL GROUP BY library, kind
