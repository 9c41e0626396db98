WITH writes AS (
    SELECT 'C-' || day || hour || minutes AS counter_key, appended_at, s_order, money,
        epoch_us(appended_at) - epoch_us(lag(appended_at) OVER (
            PARTITION BY day, hour, minutes ORDER BY appended_at)) > 86400000000 AS starts_again
    FROM recharges
), last_lives AS (
    SELECT *,
        count(*) FILTER (starts_again) OVER (PARTITION BY counter_key ORDER BY appended_at) AS life
    FROM writes
    QUALIFY life = count(*) FILTER (starts_again) OVER (PARTITION BY counter_key)
)
SELECT counter_key, sum(s_order)::BIGINT AS succ, sum(money) AS money, max(life) AS restarts,
    max(appended_at) + INTERVAL 24 HOUR AS expires_at,
    max(appended_at) + INTERVAL 24 HOUR >= (SELECT max(appended_at) FROM recharge_log) AS is_live
FROM last_lives
GROUP BY counter_key
