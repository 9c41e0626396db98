SELECT day, p_code, succ, negative_times, sorted[1] AS min_ms,
    sorted[(succ * 50 + 99) // 100] AS p50_ms, sorted[(succ * 95 + 99) // 100] AS p95_ms,
    sorted[(succ * 99 + 99) // 100] AS p99_ms, sorted[succ] AS max_ms
FROM (
    SELECT day, p_code, count(*) AS succ, count(*) FILTER (times < 0) AS negative_times,
        list(times ORDER BY times) AS sorted
    FROM recharges
    WHERE s_order = 1
    GROUP BY day, p_code)
