-- An export loses nothing.
SELECT * REPLACE (to_json(scans)::VARCHAR AS scans) FROM stored_documents
