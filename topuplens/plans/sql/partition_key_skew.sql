SELECT topic, partition_id, sum(of_key)::BIGINT AS records, count(msg_key) AS keys,
    first(msg_key ORDER BY of_key DESC, msg_key NULLS FIRST) AS top_key,
    max(of_key) / records AS top_key_share,
    records / avg(records) OVER (PARTITION BY topic) AS relative_load
FROM (SELECT topic, partition_id, msg_key, count(*) AS of_key FROM recharge_log GROUP BY ALL)
GROUP BY topic, partition_id
