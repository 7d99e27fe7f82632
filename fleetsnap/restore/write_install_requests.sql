WITH items AS (
    SELECT 'restore' AS origin, request_id, target_cluster_id, manifest_path, pos,
           regexp_extract(uri, '^[^:]*') || ':' || folder || replace(file_name, ' ', '_') AS place,
           if(uri IS NULL, descriptor, json_object(coalesce(kind, ''), place)::VARCHAR) AS item
    FROM restores LEFT JOIN manifest_entries ON path = manifest_path WHERE outcome = 'submitted'
    UNION ALL
    SELECT 'list', request_id, named_id, NULL, pos, NULL, library_json
    FROM (SELECT *, first(target_cluster) OVER (PARTITION BY request_id ORDER BY pos) AS cluster_name FROM specs)
    JOIN names USING (cluster_name)
    WHERE n_named = 1
)
SELECT origin, request_id, target_cluster_id, manifest_path,
       '[' || coalesce(string_agg(item, ',' ORDER BY pos), '') || ']' AS libraries, count(item) AS n_libraries
FROM items GROUP BY origin, request_id, target_cluster_id, manifest_path
