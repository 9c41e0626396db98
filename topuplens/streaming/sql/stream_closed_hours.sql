SELECT hour_start, count(*) FILTER (on_time) AS total,
    count(*) FILTER (on_time AND s_order = 1) AS succ,
    coalesce(sum(money) FILTER (on_time), 0) AS total_money,
    count(*) FILTER (NOT on_time) AS late_orders,
    coalesce(sum(money) FILTER (NOT on_time), 0) AS late_money
FROM (
    SELECT *, date_trunc('hour', request_ts) AS hour_start,
        epoch_us(appended_at) < epoch_us(hour_start + INTERVAL 70 MINUTE) AS on_time
    FROM recharges
    WHERE request_ts IS NOT NULL)
GROUP BY hour_start
