SELECT batch_time, counter_key, counter_field, sum(amount) AS amount
FROM counter_writes JOIN (SELECT DISTINCT * FROM batch_ranges) USING (topic, partition_id)
WHERE group_id = 'kpi-monitor' AND from_offset <= record_offset AND record_offset < until_offset
GROUP BY ALL
