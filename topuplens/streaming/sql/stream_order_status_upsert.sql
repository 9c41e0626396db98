SELECT request_id, day, result_code, p_code, s_order, money, times, appended_at AS updated_at,
    min(appended_at) OVER request AS first_seen, count(*) OVER request AS notifications
FROM recharges
WINDOW request AS (PARTITION BY request_id)
QUALIFY row_number() OVER (
    request ORDER BY appended_at DESC, topic DESC, partition_id DESC, record_offset DESC) = 1
