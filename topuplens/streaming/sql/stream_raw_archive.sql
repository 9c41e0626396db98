SELECT make_timestamp(epoch_us(appended_at))::DATE AS arrival_date, topic, partition_id,
    count(*) AS records, count(*) - count(payload) AS null_payloads,
    coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
    min(record_offset) AS first_offset, max(record_offset) AS last_offset
FROM recharge_log
GROUP BY ALL
