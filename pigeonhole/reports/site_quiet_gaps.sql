WITH gaps AS (
    SELECT site, time AS gap_start, lead(time) OVER (PARTITION BY site ORDER BY time) AS gap_end,
        floor(epoch(gap_end - gap_start))::BIGINT AS gap_seconds
    FROM (SELECT DISTINCT scan_zipcode[:5] AS site, scan_datetime AS time FROM delivery_scans)
    WHERE time >= TIMESTAMP '2025-01-01' AND time < TIMESTAMP '2025-05-01'
)
SELECT site,
    (row_number() OVER (PARTITION BY site ORDER BY gap_end - gap_start DESC, gap_start))::INTEGER
        AS gap_rank,
    gap_start, gap_end, gap_seconds
FROM gaps
WHERE gap_end IS NOT NULL
QUALIFY gap_rank <= 3
