-- The records that the next poll appends to the log, with offsets above any that it can hold.
SELECT delivery_scan_id::HUGEINT + (1::HUGEINT << 64) AS log_offset, * FROM ${snapshot_scans}
WHERE coalesce(delivery_scan_id > (SELECT max(delivery_scan_id) FROM ${logged_scans}), true)
