SELECT * EXCLUDE (appended_at)
FROM ${logged_scans}
WHERE imb IS NOT NULL
QUALIFY delivery_scan_id IS NULL
    OR log_offset = min(log_offset) OVER (PARTITION BY delivery_scan_id)
