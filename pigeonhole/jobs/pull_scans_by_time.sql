WITH position AS (
    SELECT scan_datetime AS millis, delivery_scan_id AS id FROM ${logged_scans}
    WHERE delivery_scan_id IS NOT NULL AND scan_datetime < epoch_ms(TIMESTAMP '2025-05-01')
    ORDER BY millis DESC, id DESC
    LIMIT 1
)
FROM delivery_scans
WHERE scan_datetime < TIMESTAMP '2025-05-01' AND NOT EXISTS (
    FROM position WHERE (epoch_ms(millis), id) >= (scan_datetime, delivery_scan_id))
