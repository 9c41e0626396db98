SELECT arrival_date,
    CASE WHEN delay IS NULL THEN 'unknown' WHEN delay < 0 THEN 'early'
         WHEN delay <= 60000 THEN 'minute' WHEN delay <= 3600000 THEN 'hour'
         WHEN delay <= 86400000 THEN 'day' ELSE 'later' END AS band,
    count(*) AS total, sum(money) AS total_money,
    count(*) / sum(count(*)) OVER (PARTITION BY arrival_date) AS share, max(delay) AS max_delay_ms
FROM (SELECT *, epoch_ms(appended_at) - epoch_ms(request_ts) AS delay FROM recharges)
GROUP BY arrival_date, band
