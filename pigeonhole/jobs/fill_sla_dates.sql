WITH filled AS (
    SELECT DISTINCT request_id,
        coalesce(statement_gen_date, TIMESTAMP '2025-05-01') AS made,
        coalesce(print_sla_date, made + INTERVAL 48 HOURS) AS print_by,
        coalesce(delivery_sla_date, made + INTERVAL 168 HOURS) AS deliver_by,
        3 - list_count([statement_gen_date, print_sla_date, delivery_sla_date]) AS filled_values
    FROM mailpiece_intake
)
SELECT request_id,
    date_trunc('second', made + INTERVAL 500 MILLISECONDS) AS statement_gen_date,
    date_trunc('second', print_by + INTERVAL 500 MILLISECONDS) AS print_sla_date,
    date_trunc('second', deliver_by + INTERVAL 500 MILLISECONDS) AS delivery_sla_date,
    filled_values::INTEGER AS filled_values
FROM filled
