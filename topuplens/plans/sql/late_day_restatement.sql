SELECT day, (sum(t_order) FILTER (is_early))::BIGINT AS published_total,
    (sum(s_order) FILTER (is_early))::BIGINT AS published_succ,
    sum(money) FILTER (is_early) AS published_money,
    count(*) AS total, sum(s_order)::BIGINT AS succ, sum(money) AS total_money,
    CASE WHEN bool_and(is_early) THEN 'kept' WHEN bool_or(is_early) THEN 'restated'
         ELSE 'new' END AS merge_action
FROM (SELECT *, arrival_date < DATE '2024-03-01' AS is_early FROM recharges)
GROUP BY day
