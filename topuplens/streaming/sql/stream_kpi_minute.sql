SELECT day, hour, minutes, sum(s_order)::BIGINT AS succ, sum(money) AS total_money
FROM recharges
GROUP BY ALL
