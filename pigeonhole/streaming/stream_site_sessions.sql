WITH pauses AS (
    SELECT scan_zipcode[:5] AS site, scan_datetime,
        scan_datetime - lag(scan_datetime) OVER (PARTITION BY site ORDER BY scan_datetime) AS pause
    FROM ${logged_scans}
    WHERE COLUMNS(['imb', 'scan_datetime', 'scan_zipcode']) IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 30 * 60000) OVER (PARTITION BY site ORDER BY scan_datetime)
        AS session
    FROM pauses
)
SELECT site, epoch_ms(min(scan_datetime)) AS first_scan_at,
    epoch_ms(max(scan_datetime)) AS last_scan_at, count(*) AS records
FROM numbered
GROUP BY site, session
