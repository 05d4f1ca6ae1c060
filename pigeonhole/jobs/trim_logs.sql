WITH piece_records AS ${logged_pieces},
readable AS (
    SELECT 'mailpiece_log' AS log_name, log_offset, imb, mailpiece_id AS id FROM piece_records
    UNION ALL
    SELECT 'scan_log', log_offset, imb, delivery_scan_id FROM ${logged_scans}
),
cursor_holders AS (FROM readable QUALIFY id = max(id) OVER (PARTITION BY log_name)),
expired AS (
    FROM ${piece_states} ANTI JOIN cursor_holders USING (imb)
    WHERE statement_gen_date < epoch_ms(TIMESTAMP '2025-02-01')
)
FROM (
    SELECT 'mailpiece_log' AS log_name, * FROM mailpiece_log
    UNION ALL
    SELECT 'scan_log', * FROM scan_log
) ANTI JOIN (FROM readable SEMI JOIN expired USING (imb)) USING (log_name, log_offset)
