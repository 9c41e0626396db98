SELECT counter_key, counter_field, sum(amount) AS counter_value,
    count(DISTINCT (run_id, batch_id)) AS batches, max(written_at) AS last_written_at
FROM (
    SELECT DISTINCT * FROM counter_deltas
    QUALIFY written_at = max(written_at) OVER (PARTITION BY run_id, batch_id))
GROUP BY counter_key, counter_field
