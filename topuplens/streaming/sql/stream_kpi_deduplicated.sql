SELECT day, count(*) AS total, sum(s_order)::BIGINT AS succ, sum(money) AS total_money,
    sum(times)::BIGINT AS total_time, sum(copies - 1)::BIGINT AS dropped
FROM (
    SELECT request_id, result_code, p_code, money, times, day, s_order, count(*) AS copies
    FROM recharges
    GROUP BY ALL)
GROUP BY day
