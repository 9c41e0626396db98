SELECT group_id, sum(partitions)::BIGINT AS partition_count,
    '{' || string_agg(to_json(topic) || ':{' || starts || '}', ',' ORDER BY topic) || '}' AS offsets_json,
    '{' || string_agg(to_json(topic) || ':[' || ids || ']', ',' ORDER BY topic) || '}' AS assignment_json
FROM (
    SELECT group_id, topic, count(*) AS partitions,
        string_agg(format('"{}":{}', partition_id, until_offset), ',' ORDER BY partition_id) AS starts,
        string_agg(partition_id::VARCHAR, ',' ORDER BY partition_id) AS ids
    FROM stored_offsets
    GROUP BY group_id, topic)
GROUP BY group_id
