SELECT * REPLACE (
    epoch_ms(statement_gen_date) AS statement_gen_date,
    epoch_ms(print_sla_date) AS print_sla_date,
    epoch_ms(delivery_sla_date) AS delivery_sla_date)
FROM mailpieces
