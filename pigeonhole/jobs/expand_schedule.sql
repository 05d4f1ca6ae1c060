WITH checkpoints AS (
    SELECT *, statement_gen_date + to_hours(4 * step) AS checkpoint_at
    FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS step FROM mailpieces)
)
SELECT mailpiece_id, step, c.imb, checkpoint_at, count(delivery_scan_id) AS scans_so_far
FROM checkpoints c LEFT JOIN delivery_scans s
    ON s.imb = c.imb AND scan_datetime BETWEEN statement_gen_date AND checkpoint_at
GROUP BY ALL
