WITH newest AS (
    SELECT cust_id, delivery_scan_id, forwarded_address,
        [trim(part) FOR part IN string_split(forwarded_address, ',')] AS split,
        CASE WHEN len(split) >= 4 THEN split END AS parts
    FROM mailpieces JOIN delivery_scans USING (imb)
    WHERE forwarded_address IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cust_id ORDER BY delivery_scan_id DESC) = 1
)
SELECT cust_id, delivery_scan_id, forwarded_address, parts[1] AS address_line_1,
    CASE WHEN len(parts) > 4 THEN array_to_string(parts[2:-4], ', ') END AS address_line_2,
    parts[-3] AS city, parts[-2] AS state, parts[-1] AS zip_code
FROM newest
