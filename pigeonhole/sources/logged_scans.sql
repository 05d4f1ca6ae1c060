-- The readable records of the scan log, decoded.
SELECT log_offset, appended_at, unnest(json_transform(object, '{
    "delivery_scan_id": "BIGINT", "imb": "VARCHAR", "scan_datetime": "BIGINT",
    "scan_zipcode": "VARCHAR", "delivery_status": "VARCHAR", "is_returned": "INTEGER",
    "is_forwarded": "INTEGER", "forwarded_address": "VARCHAR",
    "return_start_date": "BIGINT", "forward_start_date": "BIGINT"}'))
FROM ${judged_records}
WHERE log_name = 'scan_log' AND fault IS NULL
