-- The documents of `piece_records` and `scan_records` as they are stored.
SELECT * REPLACE (
    epoch_ms(statement_gen_date)::DATE AS statement_gen_date,
    epoch_ms(print_sla_date)::DATE AS print_sla_date,
    epoch_ms(delivery_sla_date)::DATE AS delivery_sla_date)
FROM ${wire_documents}
