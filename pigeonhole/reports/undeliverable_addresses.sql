SELECT zip5, address_line_1, address_line_2, count(*) AS pieces,
    count(*) FILTER (returned) AS returned_pieces, count(DISTINCT cust_id) AS customers,
    returned_pieces / pieces AS return_rate,
    max(statement_gen_date) FILTER (returned) AS last_returned_statement
FROM (
    SELECT *, imb IN (SELECT imb FROM delivery_scans WHERE is_returned) AS returned
    FROM ${addressed_pieces}
)
GROUP BY zip5, address_line_1, address_line_2
HAVING returned_pieces >= 2
