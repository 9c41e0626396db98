SELECT day, count(*) AS total, sum(s_order)::BIGINT AS succ,
    sum(money) AS total_money, sum(times)::BIGINT AS total_time
FROM recharges
GROUP BY ALL
