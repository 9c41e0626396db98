WITH arrivals AS (
    SELECT topic, partition_id, record_offset, make_timestamp(epoch_us(appended_at))::DATE AS arrived_on
    FROM recharge_log
), starts AS (
    SELECT replay_date, topic, partition_id,
        coalesce(min(record_offset) FILTER (arrived_on >= replay_date), max(record_offset) + 1)
            AS start_offset
    FROM (SELECT *, unnest((SELECT list(DISTINCT arrived_on) FROM arrivals)) AS replay_date FROM arrivals)
    GROUP BY replay_date, topic, partition_id
)
SELECT starts.*, count(*) FILTER (record_offset >= start_offset) AS records_to_replay
FROM starts JOIN arrivals USING (topic, partition_id)
GROUP BY ALL
