SELECT outcome, count(*) AS documents, count(*) / sum(count(*)) OVER () AS share,
    min(scan_count)::INTEGER AS min_scans, max(scan_count)::INTEGER AS max_scans,
    avg(scan_count) AS mean_scans
FROM ${document_outcomes}
GROUP BY outcome
