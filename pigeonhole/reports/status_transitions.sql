SELECT from_status, to_status, count(*) AS transitions,
    transitions / sum(transitions) OVER (PARTITION BY from_status) AS share,
    avg(seconds) / 3600 AS mean_hours
FROM ${scan_legs}
GROUP BY from_status, to_status
