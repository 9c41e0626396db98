SELECT second::DATE AS arrival_date, topic, partition_id, sum(arrived)::BIGINT AS records,
    first(second ORDER BY arrived DESC, second) AS peak_at, max(arrived) AS peak_records,
    max(arrived) / 5000 AS share_of_limit, sum(greatest(arrived - 5000, 0))::BIGINT AS records_over_limit
FROM (
    SELECT topic, partition_id, date_trunc('second', make_timestamp(epoch_us(appended_at))) AS second,
        count(*) AS arrived
    FROM recharge_log
    GROUP BY ALL)
GROUP BY ALL
