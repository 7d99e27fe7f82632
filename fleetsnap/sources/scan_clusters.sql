SELECT listing_id, pos, listed_at, cluster_id, cluster_name,
       CASE WHEN cluster_id IS NULL THEN 'no_id' WHEN cluster_name IS NULL THEN 'no_name' END AS problem
FROM listed_clusters
UNION ALL
SELECT listing_id, NULL, listed_at, NULL, NULL, 'unreadable' FROM listing_pages WHERE NOT readable
