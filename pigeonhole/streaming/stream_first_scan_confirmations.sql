SELECT imb, epoch_ms(scan_datetime) AS confirmed_at, log_offset AS scan_offset, scan_zipcode,
    (print_sla_date - scan_datetime) // 1000 AS seconds_to_spare
FROM ${stream_compact_mailpieces} JOIN ${logged_scans} USING (imb)
WHERE scan_datetime BETWEEN statement_gen_date AND print_sla_date
QUALIFY row_number() OVER (PARTITION BY imb ORDER BY scan_datetime, log_offset) = 1
