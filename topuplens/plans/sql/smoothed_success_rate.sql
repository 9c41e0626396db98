WITH RECURSIVE hours AS MATERIALIZED (
    SELECT p_code, date_trunc('hour', request_ts) AS hour_start, count(*) AS total,
        avg(s_order) AS success_rate,
        row_number() OVER (PARTITION BY p_code ORDER BY hour_start) AS step
    FROM recharges
    WHERE request_ts IS NOT NULL
    GROUP BY p_code, hour_start
), smoothed AS (
    SELECT *, success_rate AS smoothed_rate FROM hours WHERE step = 1
    UNION ALL
    SELECT hours.*, 0.2 * hours.success_rate + 0.8 * smoothed_rate
    FROM smoothed
    JOIN hours ON hours.p_code IS NOT DISTINCT FROM smoothed.p_code AND hours.step = smoothed.step + 1
)
SELECT * EXCLUDE (step) FROM smoothed
