SELECT topic, partition_id, group_id,
    coalesce(latest.until_offset, stored_offsets.until_offset) AS until_offset,
    stored_offsets.until_offset AS previous_offset, batch_time AS committed_at,
    CASE WHEN stored_offsets.until_offset IS NULL THEN 'inserted'
         WHEN batch_time IS NULL THEN 'kept' ELSE 'replaced' END AS merge_action
FROM stored_offsets
FULL JOIN (
    SELECT * FROM batch_ranges
    WHERE is_committed
    QUALIFY row_number() OVER (PARTITION BY topic, partition_id, group_id ORDER BY batch_time DESC) = 1
) latest USING (topic, partition_id, group_id)
