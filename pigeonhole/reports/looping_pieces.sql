WITH visits AS (
    SELECT imb, scan_zipcode[:5] AS site, scan_datetime, row_number() OVER travel AS place
    FROM delivery_scans
    WHERE NOT (is_returned OR is_forwarded)
    WINDOW travel AS (PARTITION BY imb ORDER BY scan_datetime, delivery_scan_id)
    QUALIFY site IS DISTINCT FROM lag(site) OVER travel
)
SELECT imb, site AS loop_site, count(*) AS loop_visits,
    (sum(loop_visits) OVER (PARTITION BY imb))::BIGINT AS total_visits,
    list(scan_datetime ORDER BY place)[3] AS looping_since
FROM visits
GROUP BY imb, site
QUALIFY loop_visits >= 3
    AND row_number() OVER (PARTITION BY imb ORDER BY loop_visits DESC, min(place)) = 1
