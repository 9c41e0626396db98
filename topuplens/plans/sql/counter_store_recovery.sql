-- Applies the writes one by one, as the store did.
WITH RECURSIVE writes AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY counter_key, counter_field ORDER BY written_at) AS step
    FROM (SELECT DISTINCT * FROM counter_deltas)
), states AS (
    SELECT counter_key, counter_field, coalesce(counter_value, 0) AS counter_value, expires_at,
        0::BIGINT AS step
    FROM counter_store
    FULL JOIN (SELECT DISTINCT counter_key, counter_field FROM writes)
        USING (counter_key, counter_field)
    UNION ALL
    SELECT states.counter_key, states.counter_field,
        amount + CASE WHEN written_at > expires_at THEN 0 ELSE counter_value END,
        CASE WHEN states.counter_key LIKE 'C-%' THEN written_at + INTERVAL 24 HOUR
             WHEN written_at <= expires_at THEN expires_at END,
        writes.step
    FROM states
    JOIN writes ON writes.counter_key = states.counter_key
        AND writes.counter_field = states.counter_field AND writes.step = states.step + 1
)
SELECT counter_key, counter_field, counter_value, expires_at,
    (expires_at < (SELECT max(written_at) FROM counter_deltas)) IS NOT TRUE AS is_live
FROM states
QUALIFY step = max(step) OVER (PARTITION BY counter_key, counter_field)
