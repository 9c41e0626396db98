SELECT day, province, result_code, count(*) AS failures, coalesce(sum(fee), 0) AS failed_fees,
    count(*) / sum(count(*)) OVER (PARTITION BY day, province) AS share_of_failures,
    count(*) / max(all_orders) AS share_of_orders,
    (rank() OVER (PARTITION BY day, province ORDER BY count(*) DESC))::INTEGER AS place
FROM (SELECT *, count(*) OVER (PARTITION BY day, province) AS all_orders FROM named_recharges)
WHERE s_order = 0
GROUP BY day, province, result_code
