SELECT slug, snapshot_date, count(*) AS n_files, sum(octet_length(content))::BIGINT AS n_bytes,
       n_bytes - lag(n_bytes) OVER days AS growth_bytes, (sum(n_bytes) OVER days)::BIGINT AS cumulative_bytes,
       first(name ORDER BY octet_length(content) DESC, name) AS largest_file
FROM folder_files GROUP BY slug, snapshot_date WINDOW days AS (PARTITION BY slug ORDER BY snapshot_date)
