WITH RECURSIVE requests AS (
    SELECT source_cluster AS a, target_cluster AS b FROM restore_requests WHERE a IS NOT NULL AND b IS NOT NULL
), links AS (
    SELECT a, b FROM requests UNION SELECT b, a FROM requests
), reach AS (
    SELECT a AS origin, a AS reached FROM links
    UNION
    SELECT origin, b FROM reach JOIN links ON a = reached WHERE origin <= b
), members AS (
    SELECT reached AS cluster_name, min(origin) AS family FROM reach GROUP BY ALL
), sent AS (
    SELECT family, count(*) AS n_requests FROM requests JOIN members ON cluster_name = a GROUP BY ALL
)
SELECT cluster_name, family, count(*) OVER (PARTITION BY family) AS family_size, n_requests
FROM members JOIN sent USING (family)
