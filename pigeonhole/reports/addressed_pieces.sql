-- The mailpieces with their address in the form in which addresses are compared.
SELECT mailpiece_id, cust_id, imb, statement_gen_date, zip_code[:5] AS zip5,
    upper(trim(coalesce(address_line_1, ''))) AS address_line_1,
    upper(trim(coalesce(address_line_2, ''))) AS address_line_2
FROM mailpieces
