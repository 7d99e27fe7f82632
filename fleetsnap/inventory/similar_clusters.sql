WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY cluster_id) AS n FROM current_libraries QUALIFY n >= 5
)
SELECT a.cluster_id AS cluster_a, b.cluster_id AS cluster_b, count(*) AS n_shared,
       n_shared / (a.n + b.n - n_shared) AS similarity
FROM sized a JOIN sized b ON a.library = b.library AND a.cluster_id < b.cluster_id
GROUP BY a.cluster_id, b.cluster_id, a.n, b.n HAVING 5 * n_shared >= 4 * (a.n + b.n - n_shared)
