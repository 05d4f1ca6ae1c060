WITH piece_records AS ${logged_pieces}, scan_records AS ${logged_scans},
rebuilt AS ${dated_documents}
SELECT * REPLACE (to_json(scans)::VARCHAR AS scans)
FROM (FROM rebuilt UNION ALL FROM stored_documents ANTI JOIN rebuilt USING (imb))
WHERE coalesce(statement_gen_date > DATE '2025-01-31', true)
