SELECT grain, day,
    CASE WHEN grain IN ('hour', 'minute') THEN hour END AS hour,
    CASE WHEN grain = 'minute' THEN minutes END AS minutes,
    CASE WHEN grain = 'province' THEN p_code END AS p_code,
    count(*) AS total, sum(s_order)::BIGINT AS succ, sum(money) AS total_money,
    sum(times)::BIGINT AS total_time
FROM (SELECT *, unnest(['day', 'hour', 'province', 'minute']) AS grain FROM recharges)
GROUP BY 1, 2, 3, 4, 5
