WITH declared (log_name, names) AS (
    SELECT 'mailpiece_log', list(column_name) FROM (DESCRIBE mailpieces)
    UNION ALL SELECT 'scan_log', list(column_name) FROM (DESCRIBE delivery_scans)
    UNION ALL SELECT 'document_log', list(column_name) FROM (DESCRIBE stored_documents)
), fields AS (
    SELECT log_name, log_offset, names, json_keys(object) AS sent,
        unnest(list_distinct(names || sent)) AS field
    FROM ${judged_records} JOIN declared USING (log_name)
    WHERE object IS NOT NULL
)
SELECT log_name, field, if(field IN names, 'missing', 'unexpected') AS problem,
    count(*) AS records, min(log_offset) AS first_offset, max(log_offset) AS last_offset
FROM fields
WHERE NOT (field IN names AND field IN sent)
GROUP BY ALL
