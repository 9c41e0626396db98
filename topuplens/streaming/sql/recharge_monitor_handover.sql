WITH sides AS (
    SELECT *, coalesce(record_offset < min(record_offset) FILTER (arrival_date >= DATE '2024-03-01')
        OVER (PARTITION BY topic, partition_id), true) AS is_before
    FROM classified
)
SELECT topic, partition_id,
    CASE WHEN (SELECT bool_or(is_before) FROM sides)
        THEN coalesce(max(record_offset + 1) FILTER (is_before), min(record_offset)) END AS handover_offset,
    max(record_offset) + 1 AS until_offset,
    count(*) FILTER (is_before) AS records_before, count(*) FILTER (NOT is_before) AS records_after,
    count(*) FILTER (is_before AND outcome = 'order') AS orders_before,
    count(*) FILTER (NOT is_before AND outcome = 'order') AS orders_after
FROM sides
GROUP BY topic, partition_id
