SELECT log_name, log_offset, coalesce(fault, 'null_key') AS reason, payload
FROM ${judged_records}
WHERE fault IS NOT NULL OR (object ->> '$.imb') IS NULL
