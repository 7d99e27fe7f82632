SELECT *, replace(cluster_name, ' ', '_') AS slug, count(*) OVER (PARTITION BY slug) AS n_same_slug,
       count(*) OVER (PARTITION BY cluster_name) AS n_same_name,
       max(cluster_id) OVER (PARTITION BY slug) AS folder_owner
FROM clusters QUALIFY n_same_slug > 1
