SELECT province, weekday, list(total ORDER BY hour_no) AS total_by_hour,
    list(succ ORDER BY hour_no) AS succ_by_hour, list(money ORDER BY hour_no) AS money_by_hour,
    list(times ORDER BY hour_no) AS time_by_hour
FROM (
    SELECT province, isodow(request_ts)::INTEGER AS weekday, hour_no,
        count(*) FILTER (hour(request_ts) = hour_no) AS total,
        count(*) FILTER (hour(request_ts) = hour_no AND s_order = 1) AS succ,
        coalesce(sum(money) FILTER (hour(request_ts) = hour_no), 0) AS money,
        coalesce(sum(times) FILTER (hour(request_ts) = hour_no), 0)::BIGINT AS times
    FROM (SELECT *, unnest(range(24)) AS hour_no FROM named_recharges WHERE request_ts IS NOT NULL)
    GROUP BY ALL)
GROUP BY province, weekday
