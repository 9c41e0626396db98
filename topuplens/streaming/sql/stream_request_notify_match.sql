SELECT asked.topic, asked.partition_id, asked.record_offset, asked.request_id,
    count(s_order) AS notifications,
    CASE max(s_order) WHEN 1 THEN 'succeeded' WHEN 0 THEN 'failed' ELSE 'unanswered' END AS status,
    epoch_ms(min(answer.appended_at)) - epoch_ms(min(asked.appended_at)) AS wait_ms
FROM fields asked
LEFT JOIN recharges answer ON answer.request_id = asked.request_id
    AND abs(epoch_us(answer.appended_at) - epoch_us(asked.appended_at)) <= 600000000
WHERE lower(service_name) = 'sendrechargereq' AND asked.request_id IS NOT NULL
GROUP BY 1, 2, 3, 4
