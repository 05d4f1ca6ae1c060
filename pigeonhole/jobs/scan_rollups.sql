-- The summary and the ordered list of each barcode's `scan_records`.
SELECT imb,
    arg_max(delivery_status, log_offset) AS delivery_status,
    max(is_returned) AS is_returned,
    max(is_forwarded) AS is_forwarded,
    arg_max(forwarded_address, log_offset) AS forwarded_address,
    max(return_start_date) AS return_start_date,
    max(forward_start_date) AS forward_start_date,
    list(struct_pack(
        delivery_scan_id, scan_datetime, scan_zipcode, delivery_status,
        is_returned := is_returned IS NOT DISTINCT FROM 1,
        is_forwarded := is_forwarded IS NOT DISTINCT FROM 1,
        forwarded_address, return_start_date, forward_start_date) ORDER BY log_offset) AS scans
FROM scan_records
WHERE imb IS NOT NULL
GROUP BY imb
