SELECT day, texts[list_position(names, 'channel')] AS channel,
    texts[list_position(names, 'appVersion')] AS app_version,
    count(*) AS total, sum(s_order)::BIGINT AS succ, sum(money) AS total_money,
    sum(times)::BIGINT AS total_time, succ / total AS success_rate
FROM recharges JOIN entries USING (topic, partition_id, record_offset)
GROUP BY 1, 2, 3
