WITH edits AS (
    SELECT topic, partition_id, until_offset,
        coalesce(min(record_offset + 1)
            FILTER (outcome NOT IN ('order', 'other_service') AND record_offset >= until_offset),
            until_offset) AS past_bad_record,
        min(record_offset) FILTER (arrival_date >= DATE '2024-03-08') AS rewound_to
    FROM classified JOIN stored_offsets USING (topic, partition_id)
    WHERE group_id = 'kpi-monitor'
    GROUP BY topic, partition_id, until_offset
)
SELECT counter_key, counter_field, sum(amount) AS counter_value
FROM (
    SELECT *, unnest([record_offset < until_offset, record_offset >= past_bad_record,
        record_offset >= rewound_to]) AS is_read
    FROM counter_writes JOIN edits USING (topic, partition_id))
WHERE is_read
GROUP BY ALL
