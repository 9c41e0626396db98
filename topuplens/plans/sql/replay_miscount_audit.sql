SELECT reader AS group_id, day, count(*) AS true_total, sum(reads)::BIGINT AS counted_total,
    count(*) FILTER (reads = 0) AS unread_orders, count(*) FILTER (reads > 1) AS reread_orders,
    sum(money) AS true_money, sum(money * reads) AS counted_money
FROM (
    SELECT reader, day, money, count(group_id) AS reads
    FROM (SELECT *, unnest((SELECT list(DISTINCT group_id) FROM batch_ranges)) AS reader FROM recharges) o
    LEFT JOIN (SELECT DISTINCT * FROM batch_ranges) r
        ON group_id = reader AND r.topic = o.topic AND r.partition_id = o.partition_id
        AND from_offset <= record_offset AND record_offset < until_offset
    GROUP BY reader, o.topic, o.partition_id, record_offset, day, money)
GROUP BY reader, day
