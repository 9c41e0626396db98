WITH runs AS (
    SELECT *, sum(s_order) OVER (PARTITION BY p_code
        ORDER BY appended_at, topic, partition_id, record_offset) - s_order AS run
    FROM recharges
)
SELECT p_code, row_number() OVER (PARTITION BY p_code ORDER BY run) AS streak_no,
    count(*) FILTER (s_order = 0) AS failures,
    min(appended_at) FILTER (s_order = 0) AS started_at,
    max(appended_at) FILTER (s_order = 0) AS last_failure_at,
    max(appended_at) FILTER (s_order = 1) AS recovered_at
FROM runs
GROUP BY p_code, run
HAVING failures >= 3
