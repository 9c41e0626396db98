WITH attempts AS (
    SELECT run_id, batch_id, written_at,
        list(CASE
            WHEN counter_key LIKE 'A-%' AND counter_field IN ('total', 'succ', 'money', 'ttime') THEN 'day'
            WHEN counter_key LIKE 'A-%' AND counter_field[1:2] IN ('t-', 's-') THEN 'hour'
            WHEN counter_key LIKE 'B-%' THEN 'province'
            WHEN counter_key LIKE 'C-%' THEN 'minute' ELSE 'other' END) AS reached,
        trunc(sum(if(counter_key LIKE 'A-%' AND counter_field = 'total', amount, 0)))::BIGINT
            AS order_count
    FROM (SELECT DISTINCT * FROM counter_deltas)
    GROUP BY run_id, batch_id, written_at
), checked AS (
    SELECT *, [grain FOR grain IN ['day', 'hour', 'province', 'minute']
        IF NOT list_contains(reached, grain)] AS missing
    FROM attempts
)
SELECT run_id, batch_id, written_at, array_to_string(missing, ',') AS missing_grains, order_count,
    EXISTS (
        FROM checked later
        WHERE later.run_id = checked.run_id AND later.batch_id = checked.batch_id
            AND later.written_at > checked.written_at AND len(later.missing) = 0) AS is_repaired
FROM checked
WHERE len(missing) > 0
