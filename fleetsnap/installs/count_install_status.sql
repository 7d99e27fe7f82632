SELECT * FROM poll_counts
