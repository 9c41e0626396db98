SELECT p_code, p_name, coalesce(total, 0) AS total, coalesce(succ, 0) AS succ,
    (SELECT count(*) FROM dictionary other WHERE other.p_name = dictionary.p_name) AS codes_with_name,
    CASE WHEN p_code IS NULL THEN 'missing' WHEN line_no IS NULL THEN 'unknown'
         WHEN total IS NULL THEN 'unused' ELSE 'mapped' END AS status
FROM (SELECT p_code, count(*) AS total, sum(s_order)::BIGINT AS succ FROM recharges GROUP BY ALL)
FULL JOIN dictionary USING (p_code)
