SELECT statement_gen_date::DATE AS statement_day, imb[6:11] AS mailer_id, count(*) AS pieces,
    count(*) FILTER (entered_at <= print_sla_date) AS on_time,
    count(*) FILTER (entered_at > print_sla_date) AS late,
    count(*) FILTER (entered_at IS NULL AND print_sla_date < TIMESTAMP '2025-05-01') AS overdue,
    pieces - on_time - late - overdue AS pending,
    on_time / nullif(pieces - pending, 0) AS on_time_rate
FROM ${piece_progress}
GROUP BY statement_day, mailer_id
