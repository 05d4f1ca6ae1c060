SELECT imb, cust_id, epoch_ms(p.delivery_sla_date) AS delivery_sla_date,
    count(log_offset) AS scan_records
FROM ${stream_compact_mailpieces} p LEFT JOIN ${logged_scans} USING (imb)
WHERE epoch_ms(p.delivery_sla_date)
    < (SELECT max(appended_at) FROM (FROM mailpiece_log UNION ALL FROM scan_log))
GROUP BY ALL
HAVING count(*) FILTER (
    upper(trim(delivery_status)) IN ('DELIVERED', 'FORWARD_DELIVERED', 'RETURN_DELIVERED')) = 0
