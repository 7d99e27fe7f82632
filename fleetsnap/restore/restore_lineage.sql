WITH RECURSIVE logged AS (
    SELECT DISTINCT * FROM import_log WHERE message = 'INSTALLATION STARTED'
        AND source_cluster IS NOT NULL AND target_cluster IS NOT NULL AND import_date IS NOT NULL
), links AS (
    SELECT c.unique_identifier AS restore_id, p.unique_identifier AS parent_id, c.source_cluster
    FROM logged c LEFT JOIN logged p ON p.target_cluster = c.source_cluster AND p.record_timestamp < c.record_timestamp
        AND make_timestamp(epoch_us(p.record_timestamp))::DATE < c.import_date
    QUALIFY row_number() OVER (PARTITION BY restore_id ORDER BY p.record_timestamp DESC, parent_id DESC) = 1
), chains AS (
    SELECT restore_id, parent_id, restore_id AS root_id, source_cluster AS origin_cluster, 0::BIGINT AS depth
    FROM links WHERE parent_id IS NULL
    UNION ALL
    SELECT l.restore_id, l.parent_id, root_id, origin_cluster, depth + 1
    FROM links l JOIN chains c ON l.parent_id = c.restore_id
)
SELECT * FROM chains
