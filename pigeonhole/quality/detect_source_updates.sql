WITH source AS (
    SELECT COLUMNS(*)::VARCHAR FROM ${snapshot_mailpieces} p
    QUALIFY p.mailpiece_id = max(p.mailpiece_id) OVER (PARTITION BY imb)
), logged AS (
    SELECT COLUMNS(*)::VARCHAR FROM ${stream_compact_mailpieces}
)
SELECT imb, column_name, source_value, logged_value
FROM (FROM source UNPIVOT INCLUDE NULLS (source_value FOR column_name IN (COLUMNS(* EXCLUDE imb))))
JOIN (FROM logged UNPIVOT INCLUDE NULLS (logged_value FOR column_name IN (COLUMNS(* EXCLUDE imb))))
    USING (imb, column_name)
WHERE source_value IS DISTINCT FROM logged_value
