SELECT * EXCLUDE (log_offset, appended_at)
FROM ${logged_pieces}
WHERE mailpiece_id IS NOT NULL
QUALIFY log_offset = max(log_offset) OVER (PARTITION BY mailpiece_id)
