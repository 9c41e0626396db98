WITH asked AS (
    SELECT request_id, count(*) AS lines, max(fee) AS fee
    FROM typed
    WHERE lower(service_name) = 'sendrechargereq' AND request_id IS NOT NULL
    GROUP BY ALL
), answered AS (
    SELECT request_id, sum(s_order) AS credits, sum(money) AS money FROM recharges GROUP BY ALL
)
SELECT request_id[1:8] AS day,
    CASE WHEN lines IS NULL THEN 'unrequested' WHEN credits IS NULL THEN 'unanswered'
        WHEN credits = 0 THEN 'failed' WHEN credits > 1 THEN 'credited_repeatedly'
        WHEN fee = money THEN 'settled' ELSE 'amount_differs' END AS status,
    count(*) AS requests, coalesce(sum(fee), 0) AS asked_money, coalesce(sum(money), 0) AS credited_money
FROM asked FULL JOIN answered USING (request_id)
GROUP BY ALL
