WITH RECURSIVE sites AS MATERIALIZED (
    SELECT scan_zipcode[:5] AS site, count(*) OVER () AS n FROM delivery_scans GROUP BY site
), lanes AS MATERIALIZED (
    SELECT from_site, to_site, count(*) / sum(count(*)) OVER (PARTITION BY from_site) AS share
    FROM ${scan_legs}
    WHERE from_site <> to_site
    GROUP BY from_site, to_site
), scores AS (
    SELECT 0 AS iteration, site, n, 1 / n AS score FROM sites
    UNION ALL
    SELECT iteration + 1, site, n, 0.15 / n + 0.85 * (
        coalesce(received, 0)
        + sum(if(site IN (SELECT from_site FROM lanes), 0, score)) OVER () / n)
    FROM scores LEFT JOIN (
        SELECT to_site, sum(score * share) AS received
        FROM scores JOIN lanes ON from_site = site
        GROUP BY to_site
    ) ON to_site = site
    WHERE iteration < 20
)
SELECT site, score FROM scores WHERE iteration = 20
