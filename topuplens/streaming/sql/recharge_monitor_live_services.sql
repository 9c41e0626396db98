WITH own AS (SELECT * FROM stored_offsets WHERE group_id = 'kpi-monitor')
SELECT if(counter_field = 'money', 'HINCRBYFLOAT', 'HINCRBY') AS command, counter_key, counter_field,
    sum(amount) AS amount, if(counter_key LIKE 'C-%', 86400, NULL) AS life_seconds
FROM counter_writes LEFT JOIN own USING (topic, partition_id)
WHERE record_offset >= until_offset OR topic NOT IN (SELECT topic FROM own)
GROUP BY ALL
