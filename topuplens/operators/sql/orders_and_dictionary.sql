-- The log's fields, each record's outcome, the orders and the dictionary.
WITH objects AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(payload) THEN
        CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS object
    FROM recharge_log
), entries AS MATERIALIZED (
    -- Reversed, so that a search for a name finds its last occurrence.
    SELECT *, list_reverse(json_keys(object)) AS names,
        list_reverse(json_extract_string(object, '$.*')) AS texts
    FROM objects
), fields AS (
    SELECT topic, partition_id, record_offset, appended_at, payload, names,
        object IS NOT NULL AS is_object,
        texts[list_position(names, 'serviceName')] AS service_name,
        texts[list_position(names, 'bussinessRst')] AS result_code,
        texts[list_position(names, 'requestId')] AS request_id,
        texts[list_position(names, 'provinceCode')] AS p_code,
        texts[list_position(names, 'receiveNotifyTime')] AS notify_text,
        trim(replace(texts[list_position(names, 'chargefee')], ',', ''), ' ') AS fee_text
    FROM entries
), converted AS (
    SELECT *, try_cast(fee_text AS DOUBLE) AS fee_number,
        try_strptime(left(request_id, 17), '%Y%m%d%H%M%S%g') AS request_time,
        try_strptime(notify_text, '%Y%m%d%H%M%S%g') AS notify_time
    FROM fields
), typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(fee_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(fee_number) THEN fee_number END AS fee,
        CASE WHEN year(request_time) > 0
            AND strftime(request_time, '%Y%m%d%H%M%S%g') = left(request_id, 17)
            THEN request_time END AS request_ts,
        CASE WHEN year(notify_time) > 0 AND strftime(notify_time, '%Y%m%d%H%M%S%g') = notify_text
            THEN notify_time END AS notify_ts,
        make_timestamp(epoch_us(appended_at))::DATE AS arrival_date
    FROM converted
), classified AS (
    SELECT *, CASE
        WHEN NOT is_object THEN 'bad_json'
        WHEN service_name IS NULL THEN 'no_service'
        WHEN lower(service_name) <> 'rechargenotifyreq' THEN 'other_service'
        WHEN fee_text IS NOT NULL AND fee IS NULL THEN 'bad_fee'
        WHEN result_code = '0000' AND fee_text IS NULL THEN 'no_fee'
        WHEN result_code IS NULL THEN 'no_result'
        WHEN coalesce(length(request_id), 0) < 12 THEN 'bad_request_id'
        WHEN result_code = '0000' AND request_ts IS NULL THEN 'bad_request_time'
        WHEN result_code = '0000' AND notify_ts IS NULL THEN 'bad_notify_time'
        ELSE 'order' END AS outcome
    FROM typed
), recharges AS (
    SELECT topic, partition_id, record_offset, appended_at, request_id, result_code, p_code, fee,
        request_id[1:8] AS day, request_id[9:10] AS hour, request_id[11:12] AS minutes, request_ts,
        1 AS t_order, (result_code = '0000')::INTEGER AS s_order,
        CASE WHEN result_code = '0000' THEN fee ELSE 0 END AS money,
        CASE WHEN result_code = '0000' THEN epoch_ms(notify_ts) - epoch_ms(request_ts)
            ELSE 0 END AS times,
        arrival_date, payload
    FROM classified
    WHERE outcome = 'order'
), dictionary AS (
    SELECT pieces[1] AS p_code, pieces[2] AS p_name, line_no
    FROM (SELECT line_no, string_split(rtrim(line_text, chr(9)), chr(9)) AS pieces
          FROM province_lines)
    WHERE len(pieces) >= 2
    QUALIFY line_no = max(line_no) OVER (PARTITION BY pieces[1])
), named_recharges AS (
    SELECT recharges.*, coalesce(p_name, p_code) AS province
    FROM recharges LEFT JOIN dictionary USING (p_code)
), counter_writes AS (
    -- What each single order adds to each counter.
    SELECT topic, partition_id, record_offset, write.*
    FROM (
        SELECT *, unnest([
            {counter_key: 'A-' || day, counter_field: 'total', amount: 1::DOUBLE},
            ('A-' || day, 'succ', s_order),
            ('A-' || day, 'money', money),
            ('A-' || day, 'ttime', times),
            ('A-' || day, 't-' || hour, 1),
            ('A-' || day, 's-' || hour, s_order),
            ('B-' || day, province, s_order),
            ('C-' || day || hour || minutes, 'succ', s_order),
            ('C-' || day || hour || minutes, 'money', money)]) AS write
        FROM named_recharges)
    WHERE write.counter_field IS NOT NULL
)
