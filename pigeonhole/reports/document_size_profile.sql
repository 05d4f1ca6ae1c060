WITH sizes AS (
    SELECT imb, coalesce(len(scans), 0) AS scan_count, strlen(to_json(d)::VARCHAR) AS bytes
    FROM ${source_documents} d
)
SELECT 1::BIGINT << length(bin(bytes - 1)) AS up_to_bytes, count(*) AS documents,
    sum(bytes)::BIGINT AS total_bytes, max(scan_count) AS most_scans,
    arg_max(imb, (bytes, imb)) AS largest_imb
FROM sizes
GROUP BY up_to_bytes
