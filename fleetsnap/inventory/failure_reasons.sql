SELECT trim(regexp_replace(regexp_replace(split_part(message, chr(10), 1), '[0-9]+', '#', 'g'), spaces, ' ', 'g'))
           AS pattern,
       count(*) AS n_messages, count(DISTINCT cluster_id) AS n_clusters, count(DISTINCT library) AS n_libraries,
       min(snapshot_date) AS first_date, max(snapshot_date) AS last_date
FROM (SELECT *, unnest(messages) AS message FROM snapshot_entries WHERE bucket = 'failed'), white_space
WHERE pattern <> '' GROUP BY ALL
