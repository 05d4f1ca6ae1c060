-- The records of all three logs, each with its JSON object and what makes it unreadable, if any.
WITH records AS (
    SELECT 'mailpiece_log' AS log_name, log_offset, appended_at, payload FROM mailpiece_log
    UNION ALL SELECT 'scan_log', log_offset, appended_at, payload FROM scan_log
    UNION ALL SELECT 'document_log', log_offset, appended_at, payload FROM document_log
), objects AS (
    SELECT *, CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN payload END AS object
    FROM records
), typed AS (
    SELECT *,
        json_type(object, ['$.mailpiece_id', '$.cust_id', '$.statement_gen_date',
                           '$.print_sla_date', '$.delivery_sla_date']) AS piece_integers,
        CASE log_name
            WHEN 'mailpiece_log' THEN piece_integers
            WHEN 'scan_log' THEN json_type(object, [
                '$.delivery_scan_id', '$.scan_datetime', '$.is_returned', '$.is_forwarded',
                '$.return_start_date', '$.forward_start_date'])
            ELSE piece_integers
                || json_type(object, '$.scans[*].delivery_scan_id')
                || json_type(object, '$.scans[*].scan_datetime')
                || json_type(object, '$.scans[*].return_start_date')
                || json_type(object, '$.scans[*].forward_start_date')
        END AS integers,
        list_has_all(['NULL', 'OBJECT'],
                     [json_type(object, '$.address')] || json_type(object, '$.scans[*]'))
        AND list_has_all(['NULL', 'ARRAY'], [json_type(object, '$.scans')])
        AND list_has_all(['NULL', 'BOOLEAN'], json_type(object, '$.scans[*].is_returned')
                                              || json_type(object, '$.scans[*].is_forwarded'))
        AS nests_like_a_document
    FROM objects
)
SELECT log_name, log_offset, appended_at, payload, object,
    CASE
        WHEN payload IS NULL THEN 'no_payload'
        WHEN object IS NULL THEN 'not_an_object'
        WHEN NOT list_has_all(['NULL', 'BIGINT', 'UBIGINT'], integers) THEN 'wrong_type'
        WHEN log_name = 'document_log' AND NOT nests_like_a_document THEN 'wrong_type'
    END AS fault
FROM typed
