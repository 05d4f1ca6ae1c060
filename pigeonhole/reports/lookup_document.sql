SELECT * REPLACE (to_json(scans)::VARCHAR AS scans)
FROM stored_documents
WHERE imb = '0027190441700100000047310000000'
