SELECT if(scans IS NULL, 'NO_SCANS', coalesce(delivery_status, 'NO_STATUS')) AS outcome,
    count(*) AS pieces, count(*) / sum(count(*)) OVER () AS share
FROM ${stream_compact_mailpieces} LEFT JOIN ${stream_rollup_scans} USING (imb)
GROUP BY outcome
