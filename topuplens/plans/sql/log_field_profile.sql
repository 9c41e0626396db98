SELECT service, field_name, count(*) AS records, count(*) / max(of_service) AS share,
    min(appended_at) AS first_seen, max(appended_at) AS last_seen
FROM (
    SELECT lower(service_name) AS service, appended_at, unnest(list_distinct(names)) AS field_name,
        count(*) OVER (PARTITION BY lower(service_name)) AS of_service
    FROM fields
    WHERE is_object)
GROUP BY service, field_name
