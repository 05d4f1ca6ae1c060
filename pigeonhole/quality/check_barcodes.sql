WITH judged AS (
    SELECT mailpiece_id, imb,
        CASE
            WHEN NOT regexp_full_match(imb, '[0-9]*') THEN 'not_digits'
            WHEN length(imb) NOT IN (20, 25, 29, 31) THEN 'bad_length'
            WHEN length(imb) = 20 THEN 'no_routing'
            WHEN imb[21:] <> regexp_replace(zip_code, '[^0-9]', '', 'g') THEN 'routing_mismatch'
            ELSE 'ok'
        END AS verdict,
        CASE WHEN verdict NOT IN ('not_digits', 'bad_length') THEN imb END AS digits
    FROM mailpieces
)
SELECT mailpiece_id, imb, verdict, digits[1:2] AS barcode_id, digits[3:5] AS service_type,
    digits[6:11] AS mailer_id, digits[12:20] AS serial, digits[21:] AS routing
FROM judged
