-- The document of every mailpiece in the source tables.
WITH piece_records AS (
    SELECT mailpiece_id AS log_offset, NULL AS appended_at, * FROM ${snapshot_mailpieces}
    QUALIFY mailpiece_id = max(mailpiece_id) OVER (PARTITION BY imb)
), scan_records AS (
    SELECT delivery_scan_id AS log_offset, * FROM ${snapshot_scans}
)
FROM ${dated_documents}
