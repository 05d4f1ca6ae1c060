SELECT outcome, count(*) AS pieces, count(*) / sum(count(*)) OVER () AS share
FROM (
    SELECT coalesce(arg_max(delivery_status, delivery_scan_id), 'NO_SCANS') AS outcome
    FROM mailpieces LEFT JOIN delivery_scans USING (imb)
    GROUP BY mailpiece_id
)
GROUP BY outcome
