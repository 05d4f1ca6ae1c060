WITH piece_records AS (FROM ${logged_pieces} WHERE appended_at <= TIMESTAMP '2025-04-10'),
scan_records AS (FROM ${logged_scans} WHERE appended_at <= TIMESTAMP '2025-04-10')
SELECT * REPLACE (to_json(scans)::VARCHAR AS scans)
FROM ${dated_documents}
WHERE coalesce(statement_gen_date > DATE '2025-01-10', true)
