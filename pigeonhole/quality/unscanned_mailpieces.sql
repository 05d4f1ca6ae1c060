SELECT mailpiece_id, imb, cust_id, statement_gen_date, print_sla_date
FROM mailpieces ANTI JOIN delivery_scans USING (imb)
