WITH cells AS (
    SELECT 'mailpieces' AS table_name, column_name, text
    FROM mailpieces UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        name, address_line_1, address_line_2, city, state, zip_code, imb))
    UNION ALL
    SELECT 'delivery_scans', column_name, text
    FROM delivery_scans UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        imb, scan_zipcode, delivery_status, forwarded_address))
)
SELECT table_name, column_name, count(text) AS filled,
    count(*) FILTER (trim(text) = '') AS blank,
    count(*) FILTER (text LIKE ' %' OR text LIKE '% ') AS padded,
    count(*) FILTER (regexp_matches(text, '[\x00-\x1F]')) AS with_controls,
    count(*) FILTER (strlen(text) > length(text)) AS beyond_ascii,
    max(length(text))::INTEGER AS longest
FROM cells
GROUP BY ALL
