WITH first_bad AS (
    SELECT topic, partition_id, min(record_offset) AS blocking_offset,
        arg_min(outcome, record_offset) AS reason
    FROM classified
    WHERE outcome NOT IN ('order', 'other_service')
    GROUP BY ALL
)
SELECT topic, partition_id, blocking_offset, reason, count(*) FILTER (is_before) AS records_before,
    count(*) FILTER (is_before AND outcome = 'order') AS orders_before,
    count(*) FILTER (NOT is_before) AS records_blocked
FROM (
    SELECT *, coalesce(record_offset < blocking_offset, true) AS is_before
    FROM classified LEFT JOIN first_bad USING (topic, partition_id))
GROUP BY ALL
