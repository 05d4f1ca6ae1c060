SELECT 'mailpieces' AS table_name, count(*) AS rows FROM mailpieces
UNION ALL SELECT 'delivery_scans', count(*) FROM delivery_scans
UNION ALL SELECT 'stored_documents', count(*) FROM stored_documents
UNION ALL SELECT 'mailpiece_log', count(*) FROM mailpiece_log
UNION ALL SELECT 'scan_log', count(*) FROM scan_log
UNION ALL SELECT 'document_log', count(*) FROM document_log
