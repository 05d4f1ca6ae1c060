WITH scan_records AS (SELECT delivery_scan_id AS log_offset, * FROM ${snapshot_scans})
SELECT * REPLACE (to_json(scans)::VARCHAR AS scans) FROM ${scan_rollups}
