SELECT * REPLACE (to_json(scans)::VARCHAR AS scans)
FROM ${logged_documents}
WHERE imb = '0027190441700100000047310000000'
ORDER BY log_offset
LIMIT 1
