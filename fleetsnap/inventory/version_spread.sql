WITH top AS (
    SELECT kind, package, variant AS top_variant, count(DISTINCT cluster_id) AS n_top_clusters
    FROM variants GROUP BY kind, package, variant
    QUALIFY row_number() OVER (PARTITION BY kind, package ORDER BY n_top_clusters DESC, variant) = 1
)
SELECT kind, package, count(DISTINCT cluster_id) AS n_clusters, count(DISTINCT variant) AS n_variants,
       top_variant, n_top_clusters
FROM variants JOIN top USING (kind, package) GROUP BY ALL
