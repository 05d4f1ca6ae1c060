WITH logged AS ${logged_scans}
FROM ${snapshot_scans} ANTI JOIN (FROM logged WHERE imb IS NOT NULL) USING (delivery_scan_id)
WHERE delivery_scan_id <= (SELECT max(delivery_scan_id) FROM logged)
