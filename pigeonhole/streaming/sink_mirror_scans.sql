SELECT * EXCLUDE (log_offset, appended_at)
FROM ${logged_scans}
WHERE delivery_scan_id IS NOT NULL
QUALIFY log_offset = max(log_offset) OVER (PARTITION BY delivery_scan_id)
