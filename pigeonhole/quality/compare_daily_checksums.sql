WITH documents AS (
    SELECT true AS in_source, statement_gen_date AS day, len(scans) AS scan_count,
        to_json(d)::VARCHAR AS content
    FROM ${source_documents} d
    UNION ALL
    SELECT false, statement_gen_date, len(scans), to_json(d)::VARCHAR FROM stored_documents d
)
SELECT day,
    count(*) FILTER (in_source) AS source_documents,
    count(*) FILTER (NOT in_source) AS target_documents,
    coalesce(sum(scan_count) FILTER (in_source), 0)::BIGINT AS source_scans,
    coalesce(sum(scan_count) FILTER (NOT in_source), 0)::BIGINT AS target_scans,
    list(content ORDER BY content) FILTER (in_source)
        IS NOT DISTINCT FROM list(content ORDER BY content) FILTER (NOT in_source) AS agree
FROM documents
WHERE coalesce(day > DATE '2025-01-31', true)
GROUP BY day
