WITH logged AS ${sink_mirror_scans}, source AS ${snapshot_scans}
SELECT delivery_scan_id, imb,
    CASE
        WHEN delivery_scan_id IN (SELECT delivery_scan_id FROM logged) THEN 'changed'
        WHEN delivery_scan_id < (SELECT max(delivery_scan_id) FROM logged) THEN 'missed'
        ELSE 'pending'
    END AS finding
FROM (FROM source EXCEPT FROM logged)
UNION ALL
SELECT delivery_scan_id, imb, 'deleted' FROM logged ANTI JOIN source USING (delivery_scan_id)
