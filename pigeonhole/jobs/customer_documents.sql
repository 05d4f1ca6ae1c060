WITH pieces AS (
    SELECT m.*, count(delivery_scan_id) AS scan_count,
        arg_max(delivery_status, delivery_scan_id) AS latest_status
    FROM mailpieces m LEFT JOIN delivery_scans USING (imb)
    GROUP BY ALL
)
SELECT cust_id, arg_max(name, mailpiece_id) AS name,
    arg_max(struct_pack(address_line_1, address_line_2, city, state, zip_code), mailpiece_id)
        AS address,
    list(struct_pack(mailpiece_id, imb, statement_gen_date := statement_gen_date::DATE,
                     scan_count, latest_status) ORDER BY mailpiece_id) AS pieces
FROM pieces
GROUP BY cust_id
