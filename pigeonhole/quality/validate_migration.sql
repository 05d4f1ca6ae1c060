WITH pieces AS (
    SELECT 'source' AS side, statement_gen_date::DATE AS day,
        coalesce(arg_max(delivery_status, delivery_scan_id), 'NO_SCANS') AS outcome
    FROM mailpieces LEFT JOIN delivery_scans USING (imb)
    GROUP BY mailpiece_id, day
    UNION ALL
    SELECT 'target', statement_gen_date, outcome FROM ${document_outcomes}
)
SELECT outcome,
    count(*) FILTER (side = 'source') AS source_pieces,
    count(*) FILTER (side = 'target') AS target_documents,
    target_documents - source_pieces AS difference,
    source_pieces / nullif(sum(source_pieces) OVER (), 0) AS source_share,
    target_documents / nullif(sum(target_documents) OVER (), 0) AS target_share
FROM pieces
WHERE coalesce(day > DATE '2025-01-31', true)
GROUP BY outcome
