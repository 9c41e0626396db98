SELECT period_kind,
    CASE period_kind WHEN 'day' THEN day WHEN 'month' THEN day[1:6] ELSE 'all' END AS period,
    grouping(province) = 0 AS by_province, province, count(*) AS total, sum(s_order)::BIGINT AS succ,
    sum(money) AS total_money, sum(times)::BIGINT AS total_time, avg(s_order) AS success_rate
FROM (SELECT *, unnest(['day', 'month', 'all']) AS period_kind FROM named_recharges)
GROUP BY period_kind, period, ROLLUP (province)
