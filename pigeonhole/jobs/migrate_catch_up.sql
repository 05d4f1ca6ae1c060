WITH new_pieces AS ${polled_pieces}, new_scans AS ${polled_scans},
piece_records AS (FROM ${logged_pieces} UNION ALL BY NAME FROM new_pieces),
scan_records AS (FROM ${logged_scans} UNION ALL BY NAME FROM new_scans)
SELECT * REPLACE (to_json(scans)::VARCHAR AS scans)
FROM ${dated_documents}
WHERE imb IN (SELECT imb FROM new_pieces UNION SELECT imb FROM new_scans)
    AND coalesce(statement_gen_date > DATE '2025-01-31', true)
