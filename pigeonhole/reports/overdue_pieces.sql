SELECT mailpiece_id, imb, cust_id,
    floor(epoch(TIMESTAMP '2025-05-01' - delivery_sla_date) / 3600)::BIGINT AS hours_overdue,
    last_scan.scan_datetime AS last_scan_at, last_scan.scan_zipcode AS last_zipcode,
    last_scan.status AS last_status
FROM ${piece_progress}
WHERE delivery_sla_date < TIMESTAMP '2025-05-01' AND delivered_at IS NULL AND back_at IS NULL
