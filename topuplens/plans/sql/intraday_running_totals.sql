WITH hours AS (
    SELECT order_date, unnest(range(24))::INTEGER AS hour_no
    FROM (SELECT DISTINCT request_ts::DATE AS order_date FROM recharges WHERE request_ts IS NOT NULL)
), totals AS (
    SELECT order_date, hour_no,
        count(*) FILTER (hour(request_ts) = hour_no) AS total,
        count(*) FILTER (hour(request_ts) = hour_no AND s_order = 1) AS succ,
        count(request_ts) AS running_total, count(*) FILTER (s_order = 1) AS running_succ,
        coalesce(sum(money), 0) AS running_money, avg(s_order) AS running_rate
    FROM hours LEFT JOIN recharges ON request_ts::DATE = order_date AND hour(request_ts) <= hour_no
    GROUP BY order_date, hour_no
)
SELECT today.*, yesterday.running_total AS previous_running_total
FROM totals today
LEFT JOIN totals yesterday
    ON yesterday.order_date = today.order_date - 1 AND yesterday.hour_no = today.hour_no
