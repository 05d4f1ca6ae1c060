-- Each scan that has a successor, with the site and status of both and the seconds between them.
SELECT imb, delivery_scan_id,
    scan_zipcode[:5] AS from_site, lead(from_site) OVER travel AS to_site,
    upper(trim(delivery_status)) AS from_status, lead(from_status) OVER travel AS to_status,
    epoch(lead(scan_datetime) OVER travel - scan_datetime) AS seconds
FROM delivery_scans
WINDOW travel AS (PARTITION BY imb ORDER BY scan_datetime, delivery_scan_id)
QUALIFY seconds IS NOT NULL
