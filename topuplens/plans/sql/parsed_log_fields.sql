SELECT topic, partition_id, record_offset, is_object, service_name, result_code, request_id, p_code,
    fee, request_ts, notify_ts, epoch_ms(notify_ts) - epoch_ms(request_ts) AS elapsed_ms
FROM typed
