SELECT * REPLACE (to_json(scans)::VARCHAR AS scans)
FROM stored_documents
WHERE coalesce(statement_gen_date + INTERVAL 7776000 SECONDS > TIMESTAMP '2025-05-01', true)
