WITH documents AS (FROM ${source_documents} WHERE statement_gen_date > DATE '2025-01-31'),
pages AS (
    SELECT imb, (place - 1) // 100 AS page, to_json(list(scan ORDER BY place))::VARCHAR AS scans
    FROM (SELECT imb, generate_subscripts(scans, 1) AS place, unnest(scans) AS scan FROM documents)
    GROUP BY imb, page
)
SELECT imb, coalesce(page, 0) AS page, documents.* EXCLUDE (imb, scans), pages.scans
FROM documents LEFT JOIN pages USING (imb)
