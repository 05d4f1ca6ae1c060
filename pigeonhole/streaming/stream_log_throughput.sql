SELECT log_name, date_trunc('hour', appended_at) AS hour_start, count(*) AS records,
    count(*) FILTER (fault IS NOT NULL OR (object ->> '$.imb') IS NULL) AS unusable_records,
    coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
FROM ${judged_records}
WHERE log_name <> 'document_log'
GROUP BY ALL
