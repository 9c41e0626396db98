SELECT day, hour, count(*) AS total, sum(s_order)::BIGINT AS succ FROM recharges GROUP BY ALL
