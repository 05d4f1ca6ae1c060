WITH RECURSIVE forwardings AS (
    SELECT delivery_scan_id, upper(trim(forwarded_address)) AS target,
        upper(trim(concat_ws(', ', nullif(address_line_1, ''), nullif(address_line_2, ''),
                             nullif(city, ''), nullif(state, ''), nullif(zip_code, '')))) AS address
    FROM mailpieces JOIN delivery_scans USING (imb)
), links AS (
    SELECT address, arg_max(target, delivery_scan_id) AS next_address
    FROM forwardings
    WHERE target NOT IN ('', address)
    GROUP BY address
), walks AS (
    SELECT address, next_address AS reached, [address] AS visited FROM links
    UNION ALL
    SELECT w.address, l.next_address, list_append(visited, reached)
    FROM walks w JOIN links l ON l.address = w.reached
    WHERE NOT list_contains(visited, reached)
)
SELECT address, next_address, reached AS final_address, len(visited)::INTEGER AS hops,
    reached IS NULL AS endless
FROM links LEFT JOIN (FROM walks WHERE reached NOT IN (SELECT address FROM links)) USING (address)
