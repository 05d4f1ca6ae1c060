SELECT log_offset, delivery_scan_id, imb, scan_datetime, delivery_status
FROM ${logged_scans} ANTI JOIN ${logged_pieces} USING (imb)
WHERE imb IS NOT NULL
