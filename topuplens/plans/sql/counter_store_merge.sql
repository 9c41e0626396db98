WITH increments AS (
    SELECT counter_key, counter_field, sum(amount) AS amount FROM counter_writes GROUP BY ALL
), remaining AS (
    SELECT * FROM counter_store
    WHERE (expires_at < (SELECT max(appended_at) FROM recharge_log)) IS NOT TRUE
)
SELECT counter_key, counter_field, coalesce(counter_value, 0) + coalesce(amount, 0) AS counter_value,
    CASE WHEN amount IS NOT NULL AND counter_key LIKE 'C-%'
        THEN (SELECT max(appended_at) FROM recharge_log) + INTERVAL 24 HOUR
        ELSE expires_at END AS expires_at,
    CASE WHEN amount IS NULL THEN 'kept' WHEN remaining.counter_value IS NULL THEN 'inserted'
         ELSE 'added' END AS merge_action
FROM remaining FULL JOIN increments USING (counter_key, counter_field)
