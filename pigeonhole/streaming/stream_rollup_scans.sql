WITH scan_records AS ${logged_scans}
SELECT * REPLACE (to_json(scans)::VARCHAR AS scans) FROM ${scan_rollups}
