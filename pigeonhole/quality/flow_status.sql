WITH source_ids (table_name, id) AS (
    SELECT 'mailpieces', mailpiece_id FROM mailpieces
    UNION ALL SELECT 'delivery_scans', delivery_scan_id FROM delivery_scans
), logs (table_name, cursor, log_records, last_appended_at) AS (
    SELECT 'mailpieces', max(mailpiece_id), count(*), max(l.appended_at)
    FROM mailpiece_log l LEFT JOIN ${logged_pieces} USING (log_offset)
    UNION ALL
    SELECT 'delivery_scans', max(delivery_scan_id), count(*), max(l.appended_at)
    FROM scan_log l LEFT JOIN ${logged_scans} USING (log_offset)
)
SELECT table_name, cursor, count(id) FILTER (coalesce(id > cursor, true)) AS pending_rows,
    log_records, last_appended_at
FROM logs LEFT JOIN source_ids USING (table_name)
GROUP BY ALL
