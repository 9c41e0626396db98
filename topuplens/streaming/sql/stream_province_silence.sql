SELECT *,
    epoch_ms(coalesce(resumed_at, (SELECT max(appended_at) FROM recharge_log)))
        - epoch_ms(silent_from) AS silent_ms
FROM (
    SELECT p_code, appended_at AS silent_from,
        lead(appended_at) OVER (PARTITION BY p_code ORDER BY appended_at) AS resumed_at
    FROM (SELECT DISTINCT p_code, appended_at FROM recharges WHERE p_code IS NOT NULL))
WHERE coalesce(resumed_at, (SELECT max(appended_at) FROM recharge_log)) > silent_from + INTERVAL 2 HOUR
