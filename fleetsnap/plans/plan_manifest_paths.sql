SELECT cluster_id, snapshot_date, doc_id,
       CASE WHEN len(library_statuses) > 0
           THEN format('/backup/{0}/{1}/{0}.json', replace(v.cluster_name, ' ', '_'), snapshot_date) END
               AS manifest_path,
       CASE WHEN doc_id IS NULL THEN 'not_fetched' WHEN manifest_path IS NULL THEN 'no_libraries'
            WHEN cluster_id = max(cluster_id) OVER (PARTITION BY manifest_path) THEN 'save'
            ELSE 'superseded' END AS outcome
FROM (FROM clusters, (SELECT DISTINCT snapshot_date FROM status_docs)) v
LEFT JOIN snapshots USING (cluster_id, snapshot_date)
