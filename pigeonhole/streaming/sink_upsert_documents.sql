WITH newest AS (
    SELECT * EXCLUDE (log_offset) REPLACE (
        epoch_ms(statement_gen_date)::DATE AS statement_gen_date,
        epoch_ms(print_sla_date)::DATE AS print_sla_date,
        epoch_ms(delivery_sla_date)::DATE AS delivery_sla_date)
    FROM ${logged_documents}
    QUALIFY log_offset = max(log_offset) OVER (PARTITION BY imb)
)
SELECT * REPLACE (to_json(scans)::VARCHAR AS scans)
FROM (FROM newest UNION ALL FROM stored_documents ANTI JOIN newest USING (imb))
