WITH elements AS (
    SELECT *, generate_subscripts(scans, 1) AS position, unnest(scans) AS scan FROM stored_documents
    UNION ALL
    SELECT *, 0, NULL FROM stored_documents WHERE coalesce(len(scans), 0) = 0
)
SELECT imb, position::INTEGER AS position, mailpiece_id, cust_id, name, address.*,
    statement_gen_date, print_sla_date, delivery_sla_date,
    scan.delivery_scan_id, epoch_ms(scan.scan_datetime) AS scan_datetime, scan.scan_zipcode,
    scan.delivery_status, scan.is_returned, scan.is_forwarded, scan.forwarded_address,
    epoch_ms(scan.return_start_date) AS return_start_date,
    epoch_ms(scan.forward_start_date) AS forward_start_date
FROM elements
