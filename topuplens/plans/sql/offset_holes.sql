SELECT topic, partition_id,
    lag(record_offset) OVER (PARTITION BY topic, partition_id ORDER BY record_offset) + 1
        AS from_offset,
    record_offset AS until_offset, record_offset - from_offset AS missing
FROM recharge_log
QUALIFY missing > 0
