WITH retried AS (
    SELECT *, outcome IN ('bad_request_time', 'bad_notify_time') AND regexp_matches(request_id, '^[0-9]{17}')
        AND regexp_matches(coalesce(notify_text, ''), '^[0-9]{17}') AS is_recovered
    FROM classified
    WHERE outcome NOT IN ('order', 'other_service')
), recovered AS (
    SELECT topic, partition_id, record_offset, request_id[1:8] AS day, request_id[9:10] AS hour,
        request_id[11:12] AS minutes, coalesce(p_name, p_code) AS province, fee AS money,
        [epoch_ms(make_date(t[1:4]::INT, 1, 1) + to_months(t[5:6]::INT - 1)) + (t[7:8]::BIGINT - 1) * 86400000
            + t[9:10]::INT * 3600000 + t[11:12]::INT * 60000 + t[13:17]::INT
            FOR t IN [request_id, notify_text]] AS millis
    FROM retried LEFT JOIN dictionary USING (p_code)
    WHERE is_recovered
)
SELECT topic, partition_id, record_offset, outcome AS reason, is_recovered, day, hour, minutes, province, money,
    millis[2] - millis[1] AS times
FROM retried LEFT JOIN recovered USING (topic, partition_id, record_offset)
