WITH pieces AS (
    SELECT upper(trim(state)) AS state, statement_gen_date::DATE AS opens, (
        SELECT min(scan_datetime)::DATE FROM delivery_scans s
        WHERE s.imb = m.imb AND scan_datetime >= statement_gen_date AND upper(trim(delivery_status))
            IN ('DELIVERED', 'FORWARD_DELIVERED', 'RETURN_DELIVERED')) AS closes,
        DATE '2025-01-01' + unnest(range(120))::INTEGER AS day
    FROM mailpieces m
)
SELECT state, day, count(*) FILTER (opens = day) AS opened,
    count(*) FILTER (closes = day) AS closed,
    count(*) FILTER (opens <= day AND coalesce(closes > day, true)) AS backlog
FROM pieces
GROUP BY ALL
