WITH checked AS (
    SELECT DISTINCT *,
        CASE
            WHEN cust_id IS NULL OR name IS NULL OR address_line_1 IS NULL OR city IS NULL
                OR state IS NULL OR zip_code IS NULL OR imb IS NULL OR statement_gen_date IS NULL
                OR print_sla_date IS NULL OR delivery_sla_date IS NULL THEN 'missing_value'
            WHEN greatest(length(name), length(address_line_1), length(address_line_2)) > 100
                OR length(city) > 50 OR length(state) > 2 OR length(zip_code) > 11
                OR length(imb) > 31 THEN 'too_long'
        END AS fault
    FROM mailpiece_intake
), accepted AS (
    FROM checked
    WHERE fault IS NULL AND imb NOT IN (SELECT imb FROM mailpieces)
    QUALIFY row_number() OVER (PARTITION BY imb ORDER BY request_id) = 1
), inserted AS (
    SELECT request_id,
        (SELECT coalesce(max(mailpiece_id), 0) FROM mailpieces)
            + row_number() OVER (ORDER BY request_id) AS mailpiece_id,
        date_trunc('second', COLUMNS('.*_date') + INTERVAL 500 MILLISECONDS)
    FROM accepted
)
SELECT request_id, imb,
    coalesce(fault, if(mailpiece_id IS NULL, 'duplicate_imb', 'inserted')) AS verdict,
    inserted.* EXCLUDE (request_id)
FROM checked LEFT JOIN inserted USING (request_id)
