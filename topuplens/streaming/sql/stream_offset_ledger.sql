SELECT topic, partition_id, 'kpi-monitor' AS group_id, min(record_offset) AS first_offset,
    max(record_offset) + 1 AS until_offset, count(*) AS records
FROM recharge_log
GROUP BY topic, partition_id
