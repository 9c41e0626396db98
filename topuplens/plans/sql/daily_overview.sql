SELECT day, count(*) AS total, sum(s_order)::BIGINT AS succ, sum(money) AS total_money,
    sum(times)::BIGINT AS total_time, avg(s_order) AS success_rate,
    avg(times) FILTER (s_order = 1) AS mean_time_ms,
    first(hour || minutes ORDER BY in_minute DESC, hour || minutes) AS peak_minute,
    max(in_minute) AS peak_orders
FROM (SELECT *, count(*) OVER (PARTITION BY day, hour, minutes) AS in_minute FROM recharges)
GROUP BY day
