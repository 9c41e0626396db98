WITH all_minutes AS (
    SELECT unnest(range(midnight, midnight + INTERVAL 1 DAY, INTERVAL 1 MINUTE)) AS minute_start
    FROM (SELECT DISTINCT request_ts::DATE::TIMESTAMP AS midnight FROM recharges)
), sums AS (
    SELECT minute_start, count(*) FILTER (s_order = 1) AS succ, coalesce(sum(money), 0) AS total_money
    FROM all_minutes LEFT JOIN recharges ON date_trunc('minute', request_ts) = minute_start
    GROUP BY minute_start
)
SELECT *, (sum(succ) OVER last_hour)::BIGINT AS trailing_succ,
    sum(total_money) OVER last_hour AS trailing_money
FROM sums
WINDOW last_hour AS (ORDER BY minute_start RANGE INTERVAL 59 MINUTE PRECEDING)
