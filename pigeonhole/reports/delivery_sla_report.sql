WITH progress AS ${piece_progress}, levels AS (
    SELECT 'state_week' AS level, date_trunc('week', statement_gen_date)::DATE::VARCHAR AS week, *
    FROM progress
    UNION ALL SELECT 'state', 'ALL', * FROM progress
    UNION ALL SELECT 'total', 'ALL', * REPLACE ('ALL' AS state) FROM progress
)
SELECT level, state, week, count(*) AS pieces,
    count(*) FILTER (delivered_at <= delivery_sla_date) AS on_time,
    count(*) FILTER (delivered_at > delivery_sla_date) AS late,
    count(*) FILTER (delivered_at IS NULL AND came_back) AS returned,
    count(*) FILTER (delivered_at IS NULL AND came_back IS NOT TRUE
                     AND delivery_sla_date < TIMESTAMP '2025-05-01') AS overdue,
    pieces - on_time - late - returned - overdue AS pending,
    avg(epoch(delivered_at - delivery_sla_date) / 3600) FILTER (delivered_at > delivery_sla_date)
        AS mean_hours_late
FROM levels
GROUP BY level, state, week
