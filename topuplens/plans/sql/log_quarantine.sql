SELECT topic, partition_id, record_offset, appended_at, payload, outcome AS reason
FROM classified
WHERE outcome NOT IN ('order', 'other_service')
