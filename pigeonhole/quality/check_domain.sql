WITH limits (column_name, most) AS (
    VALUES ('name', 100), ('address_line_1', 100), ('address_line_2', 100), ('city', 50),
        ('state', 2), ('zip_code', 11), ('imb', 31), ('scan_zipcode', 11), ('delivery_status', 20),
        ('is_returned', 1), ('is_forwarded', 1), ('forwarded_address', 200)
), measures AS (
    SELECT 'mailpiece_intake' AS table_name, request_id,
        length(COLUMNS('^(name|address_line_.|city|state|zip_code|imb)$'))
    FROM mailpiece_intake
    UNION BY NAME
    SELECT 'scan_intake' AS table_name, request_id, is_returned, is_forwarded,
        length(COLUMNS(['imb', 'scan_zipcode', 'delivery_status', 'forwarded_address']))
    FROM scan_intake
)
SELECT table_name, request_id, column_name,
    if(starts_with(column_name, 'is_'), 'bad_flag', 'too_long') AS problem, found::INTEGER AS found
FROM (
    FROM measures UNPIVOT (found FOR column_name IN (COLUMNS(* EXCLUDE (table_name, request_id))))
)
JOIN limits USING (column_name)
WHERE found NOT BETWEEN 0 AND most
