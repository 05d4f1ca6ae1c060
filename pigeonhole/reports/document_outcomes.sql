-- The stored documents with the length and the outcome of their scan lists.
SELECT *, coalesce(len(scans), 0) AS scan_count,
    if(scan_count = 0, 'NO_SCANS', coalesce(scans[-1].delivery_status, 'NO_STATUS')) AS outcome
FROM stored_documents
