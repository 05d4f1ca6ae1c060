WITH pieces AS (
    SELECT *, to_json(struct_pack(*COLUMNS(* EXCLUDE (log_offset, appended_at)))) AS content
    FROM ${logged_pieces}
), scans AS (
    SELECT *, to_json(struct_pack(*COLUMNS(* EXCLUDE (log_offset, appended_at)))) AS content
    FROM ${logged_scans}
), keyed (key_name, key_value, log_offset, content) AS (
    SELECT 'mailpiece_id', mailpiece_id::VARCHAR, log_offset, content FROM pieces
    UNION ALL SELECT 'imb', imb, log_offset, content FROM pieces
    UNION ALL SELECT 'delivery_scan_id', delivery_scan_id::VARCHAR, log_offset, content FROM scans
)
SELECT key_name, key_value, count(*) AS records, count(DISTINCT content) AS versions,
    min(log_offset) AS first_offset, max(log_offset) AS last_offset
FROM keyed
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING records > 1
