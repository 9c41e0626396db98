SELECT arrival_date, outcome, count(*) AS records,
    count(*) / sum(count(*)) OVER (PARTITION BY arrival_date) AS share,
    min(appended_at) AS first_seen, max(appended_at) AS last_seen
FROM classified
GROUP BY arrival_date, outcome
