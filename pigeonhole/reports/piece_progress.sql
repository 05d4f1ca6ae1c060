-- Each mailpiece with the facts of its scans from its statement to the as-of time.
SELECT m.* REPLACE (upper(trim(state)) AS state),
    min(scan_datetime) AS entered_at,
    min(scan_datetime) FILTER (status IN ('DELIVERED', 'FORWARD_DELIVERED')) AS delivered_at,
    min(scan_datetime) FILTER (status = 'RETURN_DELIVERED') AS back_at,
    bool_or(is_returned) AS came_back,
    arg_max(struct_pack(scan_datetime, scan_zipcode, status), (scan_datetime, delivery_scan_id))
        AS last_scan
FROM mailpieces m
LEFT JOIN (SELECT *, upper(trim(delivery_status)) AS status FROM delivery_scans) s
    ON s.imb = m.imb AND scan_datetime BETWEEN statement_gen_date AND TIMESTAMP '2025-05-01'
GROUP BY ALL
