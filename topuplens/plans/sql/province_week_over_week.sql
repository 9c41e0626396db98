WITH daily AS (
    SELECT request_ts::DATE AS placed_on, province, sum(s_order)::BIGINT AS succ, sum(money) AS money
    FROM named_recharges
    WHERE request_ts IS NOT NULL
    GROUP BY ALL
)
SELECT coalesce(now.placed_on, past.placed_on + 7) AS order_date,
    coalesce(now.province, past.province) AS province,
    coalesce(now.succ, 0) AS succ, coalesce(now.money, 0) AS total_money,
    coalesce(past.succ, 0) AS previous_succ, coalesce(past.money, 0) AS previous_money,
    (coalesce(now.succ, 0) - past.succ) / nullif(past.succ, 0) AS succ_growth
FROM daily now
FULL JOIN daily past
    ON now.placed_on = past.placed_on + 7 AND now.province IS NOT DISTINCT FROM past.province
WHERE coalesce(now.placed_on, past.placed_on + 7) IN (SELECT placed_on FROM daily)
