SELECT row_number() OVER (ORDER BY statement_gen_date, mailpiece_id) AS sequence, mailpiece_id, imb
FROM mailpieces
