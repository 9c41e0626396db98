-- What the province counters hold if the dictionary stays as it is.
SELECT counter_key, counter_field, sum(amount) AS counter_value
FROM counter_writes
WHERE counter_key LIKE 'B-%'
GROUP BY ALL
