SELECT topic, partition_id, batch_no,
    coalesce(lag(max(record_offset) + 1) OVER (PARTITION BY topic, partition_id ORDER BY batch_no),
        min(record_offset)) AS from_offset,
    max(record_offset) + 1 AS until_offset, count(*) AS records
FROM (
    SELECT *, (row_number() OVER (PARTITION BY topic, partition_id ORDER BY record_offset) - 1)
        // 5000 AS batch_no
    FROM recharge_log)
GROUP BY topic, partition_id, batch_no
