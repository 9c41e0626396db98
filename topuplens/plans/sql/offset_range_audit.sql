SELECT group_id, topic, partition_id, batch_time, from_offset,
    lag(until_offset) OVER in_order AS previous_until,
    CASE WHEN from_offset > previous_until THEN 'gap'
         WHEN lag(is_committed) OVER in_order THEN 'rewind' ELSE 'replay' END AS kind,
    abs(from_offset - previous_until) AS width
FROM (SELECT DISTINCT * FROM batch_ranges)
WINDOW in_order AS (PARTITION BY group_id, topic, partition_id ORDER BY batch_time)
QUALIFY from_offset <> previous_until
