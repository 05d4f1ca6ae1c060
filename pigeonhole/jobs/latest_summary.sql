SELECT d.* REPLACE (to_json(d.scans)::VARCHAR AS scans),
    d.scans[-1].delivery_status AS latest_status,
    d.scans[-1].scan_datetime AS latest_scan_datetime
FROM stored_documents d
