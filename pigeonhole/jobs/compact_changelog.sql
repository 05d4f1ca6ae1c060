SELECT log_offset, appended_at, imb AS imb_key, payload
FROM (SELECT imb, max(log_offset) AS log_offset FROM ${logged_documents} GROUP BY imb)
JOIN document_log USING (log_offset)
