SELECT cluster_id, kind, package, count(DISTINCT variant) AS n_variants,
       string_agg(DISTINCT variant, chr(10) ORDER BY variant) AS variants, bool_or(bucket = 'failed') AS any_failed
FROM variants GROUP BY ALL HAVING n_variants > 1
