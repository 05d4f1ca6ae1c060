-- The documents of `piece_records` and `scan_records`, with all times in epoch milliseconds.
SELECT imb, mailpiece_id, cust_id, name,
    struct_pack(address_line_1, address_line_2, city, state, zip_code) AS address,
    statement_gen_date, print_sla_date, delivery_sla_date, scans
FROM ${piece_states} LEFT JOIN ${scan_rollups} USING (imb)
