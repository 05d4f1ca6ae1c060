SELECT imb[3:5] AS service_type, state, count(*) AS pieces, quantile_cont(hours, 0.5) AS p50_hours,
    quantile_cont(hours, 0.9) AS p90_hours, quantile_cont(hours, 0.99) AS p99_hours
FROM (SELECT *, epoch(delivered_at - entered_at) / 3600 AS hours FROM ${piece_progress})
WHERE hours IS NOT NULL
GROUP BY ALL
