SELECT day, (row_number() OVER (PARTITION BY day ORDER BY succ DESC, province))::INTEGER AS place,
    province, total, succ, succ / total AS success_rate, succ / nullif(of_day, 0) AS share
FROM (
    SELECT day, province, count(*) AS total, sum(s_order)::BIGINT AS succ,
        sum(sum(s_order)) OVER (PARTITION BY day) AS of_day
    FROM named_recharges
    GROUP BY day, province)
WHERE province IS NOT NULL
QUALIFY place <= 10
