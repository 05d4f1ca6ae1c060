WITH first_returns AS (
    SELECT imb, log_offset, epoch_ms(scan_datetime) AS returned_at, scan_zipcode
    FROM ${logged_scans}
    WHERE imb IS NOT NULL AND is_returned = 1
    QUALIFY log_offset = min(log_offset) OVER (PARTITION BY imb)
), recipients AS (
    SELECT imb, cust_id, name,
        struct_pack(address_line_1, address_line_2, city, state, zip_code) AS address
    FROM mailpieces
    QUALIFY mailpiece_id = max(mailpiece_id) OVER (PARTITION BY imb)
)
FROM first_returns LEFT JOIN recipients USING (imb)
