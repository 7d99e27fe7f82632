SELECT sha256(content) AS sha256, octet_length(content) AS size_bytes, count(*) AS n_copies,
       count(DISTINCT slug) AS n_slugs, first(path ORDER BY modified_at, path) AS first_path,
       size_bytes * (n_copies - 1) AS saved_bytes
FROM folder_files WHERE name <> slug || '.json' GROUP BY content
