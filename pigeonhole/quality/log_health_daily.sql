WITH pieces AS (SELECT imb, min(appended_at) AS piece_at FROM ${logged_pieces} GROUP BY imb),
marked AS (
    SELECT log_offset, imb,
        count(delivery_scan_id) OVER (PARTITION BY delivery_scan_id ORDER BY log_offset) > 1
            AS again,
        scan_datetime < max(scan_datetime) OVER (PARTITION BY imb ORDER BY log_offset) AS behind,
        appended_at < piece_at AS early
    FROM ${logged_scans} LEFT JOIN pieces USING (imb)
    WHERE imb IS NOT NULL
)
SELECT appended_at::DATE AS day, count(*) AS records, count(*) - count(imb) AS skipped,
    count(*) FILTER (again) AS redelivered, count(*) FILTER (behind) AS out_of_order,
    count(*) FILTER (early) AS before_piece
FROM scan_log LEFT JOIN marked USING (log_offset)
GROUP BY ALL
