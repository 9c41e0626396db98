SELECT floor(fee / 10) * 10 AS fee_from, count(*) AS total, sum(s_order)::BIGINT AS succ,
    avg(s_order) AS success_rate, sum(money) AS total_money,
    CASE WHEN fee_from IS NOT NULL
        THEN sum(count(fee)) OVER (ORDER BY fee_from) / sum(count(fee)) OVER () END AS cumulative_share
FROM recharges
GROUP BY fee_from
