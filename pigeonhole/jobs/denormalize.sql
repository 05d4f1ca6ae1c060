SELECT * REPLACE (to_json(scans)::VARCHAR AS scans) FROM ${source_documents}
