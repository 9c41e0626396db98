SELECT group_id, topic, partition_id, until_offset, max(record_offset) + 1 AS end_offset,
    count(*) FILTER (until_offset IS NULL OR record_offset >= until_offset) AS lag_records,
    min(appended_at) FILTER (until_offset IS NULL OR record_offset >= until_offset)
        AS oldest_pending_at,
    CASE WHEN until_offset IS NULL THEN 'unassigned'
         WHEN until_offset < min(record_offset) THEN 'expired'
         WHEN until_offset > end_offset THEN 'ahead'
         WHEN until_offset = end_offset THEN 'caught_up' ELSE 'behind' END AS status
FROM recharge_log
JOIN (SELECT DISTINCT group_id, topic FROM stored_offsets) USING (topic)
LEFT JOIN stored_offsets USING (group_id, topic, partition_id)
GROUP BY group_id, topic, partition_id, until_offset
