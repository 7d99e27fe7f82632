-- Terms that the DuckDB statements beside the queries have in common.
WITH documents AS (
    SELECT DISTINCT ON (doc_id) * FROM status_docs
), snapshots AS (
    SELECT * FROM documents
    QUALIFY row_number() OVER (PARTITION BY cluster_id, snapshot_date ORDER BY fetched_at DESC, doc_id DESC) = 1
), latest AS (
    SELECT * FROM documents
    QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY fetched_at DESC, doc_id DESC) = 1
), names AS (
    SELECT cluster_name, count(*) AS n_named, min(cluster_id) AS named_id FROM clusters GROUP BY ALL
), listing_pages AS (
    SELECT DISTINCT listing_id, listed_at, TRY(json(body)) AS page, json_extract(page, '$.clusters[*]') AS items,
           coalesce(json_type(page) = 'OBJECT' AND coalesce(json_type(page, '$.clusters'), 'NULL') IN ('NULL', 'ARRAY')
                    AND len(list_filter(items, lambda item: json_type(item) IS DISTINCT FROM 'OBJECT')) = 0, false)
               AS readable
    FROM cluster_listings
), listed_clusters AS (
    SELECT listing_id, listed_at, pos, item ->> '$.cluster_id' AS cluster_id, item ->> '$.cluster_name' AS cluster_name
    FROM (SELECT *, unnest(items) AS item, (generate_subscripts(items, 1) - 1)::INT AS pos
          FROM listing_pages WHERE readable)
), folder_files AS (
    SELECT *, split_part(path, '/', 3) AS slug, TRY_CAST(split_part(path, '/', 4) AS DATE) AS snapshot_date,
           split_part(path, '/', 5) AS name, regexp_replace(path, '[^/]+$', '') AS folder
    FROM backup_files
    WHERE regexp_full_match(path, '/backup/[^/]+/[0-9]{4}-[0-9]{2}-[0-9]{2}/[^/]+') AND year(snapshot_date) > 0
), manifest_bodies AS (
    SELECT *, TRY(json(decode(content))) AS body FROM folder_files WHERE name = slug || '.json'
), manifests AS (
    SELECT path, folder, slug, snapshot_date, body ->> '$.cluster_id' AS cluster_id,
           json_extract(body, '$.library_statuses[*]') AS items,
           coalesce(json_type(body) = 'OBJECT'
                    AND coalesce(json_type(body, '$.library_statuses'), 'NULL') IN ('NULL', 'ARRAY')
                    AND len(list_filter(items, lambda item: json_type(item) IS DISTINCT FROM 'OBJECT')) = 0, false)
                        AS sound
    FROM manifest_bodies
), raw_manifest_entries AS (
    SELECT * EXCLUDE (item), nullif((item -> '$.library')::VARCHAR, 'null') AS library, item ->> '$.status' AS status,
           item ->> '$.messages[*]' AS messages
    FROM (SELECT * EXCLUDE (items), unnest(items) AS item, (generate_subscripts(items, 1) - 1)::INT AS pos
          FROM manifests WHERE sound)
), raw_entries AS (
    SELECT * EXCLUDE (item), item.library, item.status, item.messages
    FROM (SELECT doc_id, cluster_id, snapshot_date, fetched_at, unnest(library_statuses) AS item,
                 (generate_subscripts(library_statuses, 1) - 1)::INT AS pos FROM documents)
), texts AS (
    SELECT library FROM raw_entries UNION SELECT library FROM raw_manifest_entries
    UNION SELECT spec_json FROM library_specs UNION SELECT library FROM install_polls
), descriptors AS (
    SELECT library, parsed::VARCHAR AS descriptor, json_keys(parsed)[1] AS kind,
           coalesce(json_extract(parsed, '$.*')[1], 'null'::JSON) AS first_value,
           CASE WHEN regexp_matches(first_value, '^"(dbfs|abfss|s3)') THEN first_value ->> '$' END AS uri,
           regexp_extract(uri, '[^/]*$') AS file_name
    FROM (SELECT library, TRY(json(library)) AS parsed FROM texts)
    WHERE len(json_keys(parsed)) > 0
), entries AS (
    SELECT *,
           CASE WHEN lower(status) IN ('pending', 'installed', 'failed') THEN lower(status) ELSE 'other' END AS bucket
    FROM raw_entries LEFT JOIN descriptors USING (library)
), snapshot_entries AS (
    SELECT * FROM entries SEMI JOIN snapshots USING (doc_id)
), latest_entries AS (
    SELECT * FROM entries SEMI JOIN latest USING (doc_id)
), last_entries AS (
    SELECT * FROM entries WHERE library IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY doc_id, library ORDER BY pos DESC) = 1
), current_libraries AS (
    SELECT DISTINCT cluster_id, library FROM latest_entries WHERE library IS NOT NULL
), variants AS (
    SELECT *, CASE kind WHEN 'maven' THEN regexp_extract(variant, '^[^:]*(:[^:]*)?')
                        WHEN 'cran' THEN regexp_extract(variant, '^[A-Za-z0-9._-]*')
                        ELSE translate(lower(regexp_extract(variant, '^[A-Za-z0-9._-]*')), '_.', '--') END AS package
    FROM (SELECT cluster_id, kind, bucket, if(kind = 'maven', '$.coordinates', '$.package') AS member,
                 first_value ->> member AS variant
          FROM latest_entries WHERE kind IN ('maven', 'pypi', 'cran') AND json_type(first_value, member) = 'VARCHAR')
), manifest_entries AS (
    SELECT *, lower(status) IS NOT DISTINCT FROM 'failed' AS failed
    FROM raw_manifest_entries LEFT JOIN descriptors USING (library)
), due_entries AS (
    SELECT folder || file_name AS path, snapshot_date, pos, uri FROM manifest_entries
    WHERE NOT failed AND file_name <> ''
), restores AS (
    SELECT r.*, m.path AS manifest_path, named_id AS target_cluster_id,
           CASE WHEN m.path IS NULL THEN 'no_snapshot' WHEN NOT sound THEN 'corrupt_manifest'
                WHEN n_named IS NULL THEN 'unknown_cluster' WHEN n_named > 1 THEN 'ambiguous_cluster'
                ELSE 'submitted' END AS outcome
    FROM restore_requests r
    LEFT JOIN manifests m ON m.slug = replace(r.source_cluster, ' ', '_') AND m.snapshot_date::VARCHAR = r.import_date
    LEFT JOIN names ON cluster_name = r.target_cluster
), white_space AS (
    SELECT '[\p{Z}\t-\r\x1c-\x1f\x85]+' AS spaces, '^' || spaces || '|' || spaces || '$' AS padding
), specs AS (
    SELECT s.*, d.* EXCLUDE (library), lower(regexp_replace(kind, padding, '', 'g')) AS clean_kind,
           CASE WHEN clean_kind = 'maven' THEN '{"maven":{"coordinates":' || first_value || '}}'
                WHEN clean_kind IN ('pypi', 'cran') THEN '{"' || clean_kind || '":{"package":' || first_value || '}}'
                ELSE descriptor END AS library_json
    FROM (SELECT DISTINCT * FROM library_specs) s LEFT JOIN descriptors d ON library = spec_json, white_space
), poll_rows AS (
    SELECT DISTINCT *,
           CASE WHEN lower(status) IN ('pending', 'installed', 'failed') THEN lower(status) ELSE 'other' END AS bucket
    FROM install_polls
), poll_counts AS (
    SELECT run_id, poll_ts, count(*) AS n, count(*) FILTER (bucket = 'pending') AS n_pending,
           count(*) FILTER (bucket = 'installed') AS n_installed, count(*) FILTER (bucket = 'failed') AS n_failed,
           count(*) FILTER (bucket = 'other') AS n_other
    FROM poll_rows GROUP BY ALL
), progress AS (
    SELECT *, n - n_other AS tracked, n_pending = 0 AS done,
           first(n) OVER (PARTITION BY run_id ORDER BY poll_ts) - n_other AS frozen_tracked,
           n_installed + n_failed = frozen_tracked AS frozen_done
    FROM poll_counts
), attempts AS (
    SELECT run_id, library,
           first(bucket ORDER BY poll_ts, pos) FILTER (bucket IN ('installed', 'failed')) AS ending,
           (epoch_us(min(poll_ts) FILTER (bucket IN ('installed', 'failed'))) - epoch_us(min(poll_ts))) / 1e6 AS seconds
    FROM poll_rows WHERE library IS NOT NULL GROUP BY run_id, library
    HAVING first(bucket ORDER BY poll_ts, pos) = 'pending'
), lines AS (
    SELECT DISTINCT * FROM log_lines, white_space
)
