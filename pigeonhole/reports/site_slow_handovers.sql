SELECT delivery_scan_id, imb, from_site AS site, floor(seconds)::BIGINT AS wait_seconds,
    rank() OVER (PARTITION BY site ORDER BY wait_seconds) - 1 AS shorter_waits,
    count(*) OVER (PARTITION BY site) AS site_waits
FROM ${scan_legs}
QUALIFY shorter_waits >= 0.99 * site_waits
