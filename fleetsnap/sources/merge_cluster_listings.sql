WITH winners AS (
    SELECT * FROM listed_clusters WHERE cluster_id IS NOT NULL AND cluster_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY listed_at DESC, listing_id DESC, pos DESC) = 1
)
SELECT cluster_id, coalesce(w.cluster_name, c.cluster_name) AS cluster_name, c.cluster_name AS previous_name,
       listed_at AS last_listed_at,
       CASE WHEN c.cluster_name IS NULL THEN 'inserted' WHEN listed_at IS NULL THEN 'unlisted'
            WHEN w.cluster_name <> c.cluster_name THEN 'renamed' ELSE 'unchanged' END AS change
FROM clusters c FULL JOIN winners w USING (cluster_id)
