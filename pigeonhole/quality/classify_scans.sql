WITH derived AS (
    SELECT *, upper(trim(delivery_status)) AS status,
        if(is_returned, 'RETURN_', if(is_forwarded, 'FORWARD_', ''))
            || if(ends_with(status, 'DELIVERED'), 'DELIVERED', 'IN_TRANSIT') AS derived_status
    FROM delivery_scans
)
SELECT delivery_scan_id, derived_status,
    CASE
        WHEN NOT regexp_full_match(status, '(RETURN_|FORWARD_)?(DELIVERED|IN_TRANSIT)')
            THEN 'unknown_status'
        WHEN status <> derived_status THEN 'flag_mismatch'
        WHEN is_returned AND return_start_date IS NULL
            OR is_forwarded AND forward_start_date IS NULL THEN 'missing_start_date'
        WHEN NOT is_returned AND return_start_date IS NOT NULL
            OR NOT is_forwarded AND forward_start_date IS NOT NULL THEN 'stray_start_date'
        WHEN is_forwarded AND forwarded_address IS NULL THEN 'missing_address'
        ELSE 'ok'
    END AS finding
FROM derived
