SELECT day, province, sum(s_order)::BIGINT AS succ FROM named_recharges GROUP BY ALL
