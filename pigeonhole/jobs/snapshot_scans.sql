SELECT * REPLACE (
    epoch_ms(scan_datetime) AS scan_datetime,
    is_returned::INTEGER AS is_returned,
    is_forwarded::INTEGER AS is_forwarded,
    epoch_ms(return_start_date) AS return_start_date,
    epoch_ms(forward_start_date) AS forward_start_date)
FROM delivery_scans
