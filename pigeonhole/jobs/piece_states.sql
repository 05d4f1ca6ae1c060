-- The last non-null value of each field in `piece_records`. `arg_max` skips null values.
SELECT imb, arg_max(COLUMNS(* EXCLUDE (imb, log_offset, appended_at)), log_offset)
FROM piece_records
WHERE imb IS NOT NULL
GROUP BY imb
