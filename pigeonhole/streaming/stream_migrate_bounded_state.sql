WITH piece_records AS ${logged_pieces}, scan_records AS ${logged_scans}
SELECT * REPLACE (to_json(scans)::VARCHAR AS scans)
FROM ${dated_documents}
WHERE coalesce(statement_gen_date > DATE '2025-01-31', true)
