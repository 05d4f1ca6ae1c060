SELECT from_site, to_site, count(*) AS moves, count(DISTINCT imb) AS pieces,
    quantile_cont(seconds / 3600, 0.5) AS median_hours,
    quantile_cont(seconds / 3600, 0.9) AS p90_hours
FROM ${scan_legs}
WHERE from_site <> to_site
GROUP BY ALL
