WITH fleet AS (
    SELECT count(DISTINCT cluster_id) AS n, greatest(3, n / 100) AS needed FROM current_libraries
), ones AS (
    SELECT cluster_id, library FROM current_libraries, fleet QUALIFY count(*) OVER (PARTITION BY library) >= needed
), twos AS (
    SELECT a.cluster_id, [a.library, b.library] AS items
    FROM ones a JOIN ones b ON a.cluster_id = b.cluster_id AND a.library < b.library, fleet
    QUALIFY count(*) OVER (PARTITION BY items) >= needed
), threes AS (
    SELECT a.cluster_id, list_append(a.items, library) AS grown
    FROM twos a JOIN ones b ON a.cluster_id = b.cluster_id AND a.items[2] < library, fleet
    QUALIFY count(*) OVER (PARTITION BY grown) >= needed
), fours AS (
    SELECT a.cluster_id, list_append(grown, library)
    FROM threes a JOIN ones b ON a.cluster_id = b.cluster_id AND grown[3] < library
)
SELECT array_to_string(items, chr(10)) AS bundle, len(items)::INT AS n_libraries, count(*) AS n_clusters,
       n_clusters / n AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours), fleet
GROUP BY items, n, needed HAVING n_clusters >= needed
