-- The documents of a backfill, except that rows which share a barcode are versions in a log.
WITH piece_records AS (
    SELECT mailpiece_id AS log_offset, NULL AS appended_at, * FROM ${snapshot_mailpieces}
), scan_records AS (
    SELECT delivery_scan_id AS log_offset, * FROM ${snapshot_scans}
)
SELECT * REPLACE (to_json(scans)::VARCHAR AS scans)
FROM ${dated_documents}
WHERE statement_gen_date > DATE '2025-01-31'
