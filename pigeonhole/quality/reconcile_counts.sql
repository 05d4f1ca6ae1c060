WITH pieces AS (
    SELECT imb, arg_max(statement_gen_date, mailpiece_id)::DATE AS day FROM mailpieces GROUP BY imb
), classified AS (
    SELECT CASE
        WHEN d.imb IS NULL THEN if(p.day <= DATE '2025-01-31', 'expired', 'missing')
        WHEN d.statement_gen_date <= DATE '2025-01-31' THEN 'unswept'
        ELSE if(p.imb IS NULL, 'extra', 'matched')
    END AS found
    FROM pieces p FULL JOIN stored_documents d ON p.imb = d.imb
)
SELECT category, count(found) AS barcodes
FROM (SELECT unnest(['matched', 'missing', 'expired', 'extra', 'unswept']) AS category)
LEFT JOIN classified ON found = category
GROUP BY category
