WITH wanted AS ${migrate_backfill},
stale AS (
    FROM wanted EXCEPT SELECT * REPLACE (to_json(scans)::VARCHAR AS scans) FROM stored_documents
)
SELECT imb, if(imb IN (SELECT imb FROM stored_documents), 'replace', 'insert') AS action,
    * EXCLUDE (imb)
FROM stale
UNION ALL BY NAME
SELECT imb, 'delete' AS action FROM stored_documents ANTI JOIN wanted USING (imb)
