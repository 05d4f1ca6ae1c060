WITH scans AS (
    SELECT scan_zipcode[:5] AS site, scan_datetime::DATE AS day, imb FROM delivery_scans
), daily AS (
    SELECT site, day, count(*) AS scans, count(DISTINCT imb) AS pieces FROM scans GROUP BY ALL
)
SELECT d.*, count(*) AS scans_7d, count(DISTINCT imb) AS pieces_7d,
    (rank() OVER (PARTITION BY d.day ORDER BY d.scans DESC))::INTEGER AS day_rank
FROM daily d JOIN scans s ON s.site = d.site AND s.day BETWEEN d.day - 6 AND d.day
GROUP BY d.site, d.day, d.scans, d.pieces
