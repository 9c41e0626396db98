WITH own AS (SELECT * FROM stored_offsets WHERE group_id = 'kpi-monitor')
SELECT counter_key, counter_field, sum(amount) AS counter_value
FROM counter_writes LEFT JOIN own USING (topic, partition_id)
WHERE record_offset >= until_offset OR topic NOT IN (SELECT topic FROM own)
GROUP BY ALL
