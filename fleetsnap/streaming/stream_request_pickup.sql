SELECT request_id, requested_at, count(poll_ts) > 0 AS picked_up, min(poll_ts) AS first_poll_ts,
       (epoch_us(first_poll_ts) - epoch_us(requested_at)) / 1e6 AS wait_seconds
FROM restore_requests LEFT JOIN install_polls
    ON run_id = request_id AND epoch_us(poll_ts) - epoch_us(requested_at) BETWEEN 0 AND 300000000
GROUP BY request_id, requested_at
