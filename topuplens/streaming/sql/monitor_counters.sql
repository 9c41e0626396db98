SELECT counter_key, counter_field, sum(amount) AS counter_value FROM counter_writes GROUP BY ALL
