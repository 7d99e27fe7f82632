SELECT to_timestamp((epoch_us(record_timestamp) // 900000000 - back) * 900) AS window_start,
       count(*) FILTER (NOT contains(message, 'Library Export Failed')) AS n_copied,
       count(*) - n_copied AS n_failed, n_failed / count(*) AS failure_rate
FROM lines, range(4) quarters(back)
WHERE action = 'EXPORT' AND (contains(message, 'Library Export Failed') OR contains(message, 'Library Exported to'))
GROUP BY window_start
