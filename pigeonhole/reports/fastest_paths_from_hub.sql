WITH RECURSIVE lanes AS MATERIALIZED (
    SELECT from_site, to_site,
        list(floor(seconds)::BIGINT ORDER BY seconds)[(count(*) + 1) // 2] AS cost
    FROM ${scan_legs}
    WHERE from_site <> to_site
    GROUP BY from_site, to_site
), paths (site, seconds, hops) USING KEY (site) AS (
    SELECT DISTINCT scan_zipcode[:5] AS site, 0::BIGINT, 0 FROM delivery_scans WHERE site = '47310'
    UNION ALL
    SELECT to_site, p.seconds + cost, p.hops + 1
    FROM paths p
    JOIN lanes ON from_site = p.site
    LEFT JOIN recurring.paths known ON known.site = to_site
    WHERE known.site IS NULL OR (p.seconds + cost, p.hops + 1) < (known.seconds, known.hops)
    QUALIFY row_number() OVER (PARTITION BY to_site ORDER BY p.seconds + cost, p.hops) = 1
)
FROM paths
