WITH batches AS (
    SELECT DISTINCT group_id, batch_time FROM batch_ranges
), covered AS (
    SELECT * FROM batches
    JOIN (SELECT DISTINCT group_id, topic FROM batch_ranges) USING (group_id)
    JOIN (SELECT DISTINCT topic, partition_id FROM recharge_log) USING (topic)
), starts AS (
    SELECT covered.*, until_offset
    FROM covered ASOF LEFT JOIN (SELECT DISTINCT * FROM batch_ranges WHERE is_committed)
        USING (group_id, topic, partition_id, batch_time)
), lags AS (
    SELECT group_id, batch_time, count(*) AS pending, min(appended_at) AS oldest
    FROM starts JOIN recharge_log USING (topic, partition_id)
    WHERE appended_at <= batch_time AND (record_offset >= until_offset OR until_offset IS NULL)
    GROUP BY group_id, batch_time, topic, partition_id
)
SELECT *, lag_records - lag(lag_records) OVER (PARTITION BY group_id ORDER BY batch_time) AS lag_change
FROM (
    SELECT group_id, batch_time, coalesce(sum(pending), 0)::BIGINT AS lag_records,
        count(pending) AS lagging_partitions, coalesce(max(pending), 0) AS largest_lag,
        min(oldest) AS oldest_pending_at
    FROM batches LEFT JOIN lags USING (group_id, batch_time)
    GROUP BY ALL)
