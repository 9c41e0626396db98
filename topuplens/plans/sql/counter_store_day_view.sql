SELECT *, coalesce(total = hourly_total AND succ = hourly_succ AND succ = province_succ, false)
    AS is_consistent
FROM (
    SELECT counter_key[3:] AS day,
        max(whole) FILTER (kind = 'A-' AND counter_field = 'total') AS total,
        max(whole) FILTER (kind = 'A-' AND counter_field = 'succ') AS succ,
        max(counter_value) FILTER (kind = 'A-' AND counter_field = 'money') AS total_money,
        max(whole) FILTER (kind = 'A-' AND counter_field = 'ttime') AS total_time,
        sum(if(kind = 'A-' AND counter_field LIKE 't-%', whole, 0))::BIGINT AS hourly_total,
        sum(if(kind = 'A-' AND counter_field LIKE 's-%', whole, 0))::BIGINT AS hourly_succ,
        sum(if(kind = 'B-', whole, 0))::BIGINT AS province_succ
    FROM (SELECT *, counter_key[1:2] AS kind, trunc(counter_value)::BIGINT AS whole FROM counter_store)
    WHERE kind IN ('A-', 'B-') AND length(counter_key) = 10
    GROUP BY day)
