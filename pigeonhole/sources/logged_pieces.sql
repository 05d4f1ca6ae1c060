-- The readable records of the mailpiece log, decoded.
SELECT log_offset, appended_at, unnest(json_transform(object, '{
    "mailpiece_id": "BIGINT", "cust_id": "BIGINT", "name": "VARCHAR",
    "address_line_1": "VARCHAR", "address_line_2": "VARCHAR", "city": "VARCHAR",
    "state": "VARCHAR", "zip_code": "VARCHAR", "imb": "VARCHAR",
    "statement_gen_date": "BIGINT", "print_sla_date": "BIGINT", "delivery_sla_date": "BIGINT"}'))
FROM ${judged_records}
WHERE log_name = 'mailpiece_log' AND fault IS NULL
