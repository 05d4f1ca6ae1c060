SELECT p.mailpiece_id, cust_id, delivery_scan_id AS warning_scan_id, s.imb AS warning_imb,
    scan_datetime AS warned_at
FROM ${addressed_pieces} p
JOIN ${addressed_pieces} other USING (cust_id, zip5, address_line_1, address_line_2)
JOIN delivery_scans s ON s.imb = other.imb
WHERE other.mailpiece_id <> p.mailpiece_id AND is_returned AND scan_datetime < p.statement_gen_date
QUALIFY row_number() OVER (
    PARTITION BY p.mailpiece_id ORDER BY scan_datetime DESC, delivery_scan_id DESC) = 1
