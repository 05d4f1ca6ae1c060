WITH counted AS (
    FROM ${logged_scans}
    WHERE COLUMNS(['imb', 'delivery_scan_id', 'scan_datetime', 'scan_zipcode']) IS NOT NULL
    QUALIFY log_offset = min(log_offset) OVER (PARTITION BY delivery_scan_id)
)
SELECT scan_zipcode[:5] AS site, date_trunc('hour', epoch_ms(scan_datetime)) AS hour_start,
    count(*) AS scans,
    count(*) FILTER (is_returned = 1) AS returned_scans,
    count(*) FILTER (is_forwarded = 1) AS forwarded_scans
FROM counted
GROUP BY ALL
