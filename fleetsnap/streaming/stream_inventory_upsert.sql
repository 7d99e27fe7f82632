SELECT cluster_id, pos, library, status, doc_id, fetched_at FROM latest_entries
