SELECT library, count(*) AS n_attempts, count(*) FILTER (ending = 'installed') AS n_installed,
       count(*) FILTER (ending = 'failed') AS n_failed, count(*) FILTER (ending IS NULL) AS n_unsettled,
       median(seconds) AS median_seconds, max(seconds) AS max_seconds
FROM attempts GROUP BY ALL
