SELECT day,
    (row_number() OVER (PARTITION BY day
        ORDER BY times DESC, topic, partition_id, record_offset))::INTEGER AS place,
    topic, partition_id, record_offset, request_id, p_code, money, times
FROM (
    SELECT * FROM recharges
    WHERE s_order = 1
    QUALIFY row_number() OVER (PARTITION BY request_id
        ORDER BY times DESC, topic, partition_id, record_offset) = 1)
QUALIFY place <= 20
