WITH dated AS (
    SELECT scan_count,
        if(statement_gen_date + 90 < DATE '2025-05-01', DATE '2025-05-01', statement_gen_date + 90)
            AS expiry_date,
        list_has_any([upper(trim(scan.delivery_status)) FOR scan IN scans],
                     ['DELIVERED', 'FORWARD_DELIVERED', 'RETURN_DELIVERED']) AS arrived
    FROM ${document_outcomes}
)
SELECT expiry_date, count(*) AS documents, sum(scan_count)::BIGINT AS scans,
    count(*) FILTER (arrived IS NOT TRUE) AS undelivered,
    (SELECT count(*) FROM dated later WHERE coalesce(later.expiry_date > d.expiry_date, true))
        AS remaining
FROM dated d
WHERE expiry_date IS NOT NULL
GROUP BY expiry_date
