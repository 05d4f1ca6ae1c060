WITH scans AS (
    SELECT *, 'RETURN' AS kind, is_returned AS flagged, return_start_date AS since
    FROM delivery_scans
    UNION ALL
    SELECT *, 'FORWARD', is_forwarded, forward_start_date FROM delivery_scans
)
SELECT imb, kind, max(since) AS started_at,
    min(scan_datetime) FILTER (upper(trim(delivery_status)) = kind || '_DELIVERED') AS ended_at,
    CASE WHEN ended_at >= started_at THEN epoch(ended_at - started_at) / 3600 END AS hours,
    count(*) FILTER (flagged) AS scans
FROM scans
GROUP BY imb, kind
HAVING bool_or(flagged)
