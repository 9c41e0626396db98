SELECT p_code, time_bucket(INTERVAL 15 MINUTE, request_ts) - to_minutes(back) AS window_start,
    count(*) AS total, count(*) FILTER (s_order = 0) AS failures, failures / total AS failure_rate
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM recharges WHERE request_ts IS NOT NULL)
GROUP BY p_code, window_start
HAVING failures >= 2 AND 2 * failures > total
