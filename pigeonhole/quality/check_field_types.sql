WITH fields AS (
    SELECT log_name, log_offset, object, unnest(if(
        log_name = 'mailpiece_log',
        ['mailpiece_id', 'cust_id', 'statement_gen_date', 'print_sla_date', 'delivery_sla_date'],
        ['delivery_scan_id', 'scan_datetime', 'is_returned', 'is_forwarded', 'return_start_date',
         'forward_start_date'])) AS field
    FROM ${judged_records}
    WHERE fault = 'wrong_type' AND log_name <> 'document_log'
)
SELECT log_name, field, count(*) AS records, min(log_offset) AS first_offset,
    max(log_offset) AS last_offset, arg_max(object ->> field, log_offset) AS last_value
FROM fields
WHERE json_type(object, field) NOT IN ('NULL', 'BIGINT', 'UBIGINT')
GROUP BY ALL
