SELECT group_id, batch_time, count(*) AS range_count, count(*) FILTER (held = 0) AS empty_ranges,
    sum(held)::BIGINT AS records, max(held) AS largest_range,
    coalesce(sum(bytes), 0)::BIGINT AS payload_bytes,
    epoch_ms(batch_time) - epoch_ms(min(oldest)) AS max_wait_ms
FROM (
    SELECT r.*, count(record_offset) AS held, sum(strlen(payload)) AS bytes, min(appended_at) AS oldest
    FROM (SELECT DISTINCT * FROM batch_ranges) r
    LEFT JOIN recharge_log l ON l.topic = r.topic AND l.partition_id = r.partition_id
        AND from_offset <= record_offset AND record_offset < until_offset
    GROUP BY ALL)
GROUP BY group_id, batch_time
