-- What the counters should hold up to the furthest offset read, less what the batches added.
WITH own AS (
    SELECT DISTINCT * FROM batch_ranges WHERE group_id = 'kpi-monitor' AND from_offset < until_offset
), signed_ranges AS (
    SELECT topic, partition_id, min(from_offset) AS from_offset, max(until_offset) AS until_offset,
        1 AS sign
    FROM own
    GROUP BY topic, partition_id
    UNION ALL
    SELECT topic, partition_id, from_offset, until_offset, -1 FROM own
)
SELECT counter_key, counter_field, sum(sign * amount::DECIMAL(38, 9))::DOUBLE AS amount
FROM counter_writes JOIN signed_ranges USING (topic, partition_id)
WHERE from_offset <= record_offset AND record_offset < until_offset
GROUP BY counter_key, counter_field
HAVING sum(sign * amount::DECIMAL(38, 9)) <> 0
