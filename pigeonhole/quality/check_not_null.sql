WITH counts AS (
    SELECT 'mailpiece_intake' AS table_name, count(*) AS total_rows,
        count(COLUMNS(* EXCLUDE (request_id, address_line_2)))
    FROM mailpiece_intake
    UNION ALL BY NAME
    SELECT 'scan_intake' AS table_name, count(*) AS total_rows, count(COLUMNS(
        * EXCLUDE (request_id, forwarded_address, return_start_date, forward_start_date)))
    FROM scan_intake
)
SELECT table_name, column_name, total_rows - filled AS null_rows, total_rows
FROM counts UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, total_rows))))
