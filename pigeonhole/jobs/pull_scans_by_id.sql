FROM delivery_scans
WHERE coalesce(delivery_scan_id > (SELECT max(delivery_scan_id) FROM ${logged_scans}), true)
