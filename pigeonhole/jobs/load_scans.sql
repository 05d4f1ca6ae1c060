WITH checked AS (
    SELECT DISTINCT *,
        CASE
            WHEN imb IS NULL OR scan_datetime IS NULL OR scan_zipcode IS NULL
                OR delivery_status IS NULL OR is_returned IS NULL OR is_forwarded IS NULL
                THEN 'missing_value'
            WHEN length(imb) > 31 OR length(scan_zipcode) > 11 OR length(delivery_status) > 20
                OR length(forwarded_address) > 200 THEN 'too_long'
            WHEN is_returned NOT IN (0, 1) OR is_forwarded NOT IN (0, 1) THEN 'bad_flag'
            WHEN imb NOT IN (SELECT imb FROM mailpieces) THEN 'unknown_imb'
            ELSE 'inserted'
        END AS verdict
    FROM scan_intake
), inserted AS (
    SELECT request_id,
        (SELECT coalesce(max(delivery_scan_id), 0) FROM delivery_scans)
            + row_number() OVER (ORDER BY request_id) AS delivery_scan_id,
        date_trunc('second', COLUMNS('.*_date.*') + INTERVAL 500 MILLISECONDS)
    FROM checked
    WHERE verdict = 'inserted'
)
SELECT request_id, imb, verdict, inserted.* EXCLUDE (request_id)
FROM checked LEFT JOIN inserted USING (request_id)
