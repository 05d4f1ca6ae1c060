-- What `publish_to_topics` returns, without the partitions and offsets that a transport chooses.
WITH pieces AS ${snapshot_mailpieces}, scans AS ${snapshot_scans},
piece_records AS (SELECT mailpiece_id AS log_offset, NULL AS appended_at, * FROM pieces),
scan_records AS (SELECT delivery_scan_id AS log_offset, * FROM scans)
SELECT 'sqlserver-mailpieces' AS topic, mailpiece_id AS record_id, NULL::VARCHAR AS record_key,
    to_json(pieces)::VARCHAR AS payload
FROM pieces
UNION ALL
SELECT 'sqlserver-delivery_scans', delivery_scan_id, NULL, to_json(scans)::VARCHAR FROM scans
UNION ALL
SELECT 'denormalized_mailpieces', mailpiece_id, imb, to_json(document)::VARCHAR
FROM ${wire_documents} document
