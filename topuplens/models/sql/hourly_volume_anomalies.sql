WITH arrivals AS (
    SELECT if(outcome = 'order', p_code, NULL) AS p_code,
        date_trunc('hour', make_timestamp(epoch_us(appended_at))) AS hour_start, true AS arrived
    FROM classified
), totals AS (
    SELECT p_code, hour_start, count(arrived) AS total
    FROM (
        SELECT p_code, unnest((SELECT list(DISTINCT hour_start) FROM arrivals)) AS hour_start
        FROM (SELECT DISTINCT p_code FROM arrivals WHERE p_code IS NOT NULL))
    LEFT JOIN arrivals USING (p_code, hour_start)
    GROUP BY ALL
)
SELECT *, median(abs(total - usual_total)) OVER (PARTITION BY p_code, hour(hour_start)) AS spread,
    (total - usual_total) / greatest(spread, 1) AS score, abs(score) > 5 AS is_anomaly
FROM (SELECT *, median(total) OVER (PARTITION BY p_code, hour(hour_start)) AS usual_total FROM totals)
