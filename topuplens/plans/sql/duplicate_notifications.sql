SELECT request_id, count(*) AS notifications, count(DISTINCT payload) AS distinct_payloads,
    sum(s_order)::BIGINT AS succ, min(s_order) <> max(s_order) AS is_conflict,
    min(appended_at) AS first_seen, max(appended_at) AS last_seen,
    coalesce(sum(money) FILTER (nth > 1), 0) AS excess_money
FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id, s_order
        ORDER BY appended_at, topic, partition_id, record_offset) AS nth
    FROM recharges)
GROUP BY request_id
HAVING count(*) > 1
