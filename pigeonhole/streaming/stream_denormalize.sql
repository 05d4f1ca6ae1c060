WITH piece_records AS ${logged_pieces}, scan_records AS ${logged_scans}
SELECT imb AS imb_key, * REPLACE (to_json(scans)::VARCHAR AS scans) FROM ${wire_documents}
