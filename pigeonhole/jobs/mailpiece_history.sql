WITH states AS (
    SELECT imb, log_offset,
        last_value(COLUMNS(* EXCLUDE (imb, log_offset, appended_at)) IGNORE NULLS) OVER arrival
    FROM ${logged_pieces}
    WHERE imb IS NOT NULL
    WINDOW arrival AS (PARTITION BY imb ORDER BY log_offset)
), changes AS (
    SELECT *, struct_pack(*COLUMNS(* EXCLUDE (log_offset))) AS whole
    FROM states
    QUALIFY whole IS DISTINCT FROM lag(whole) OVER (PARTITION BY imb ORDER BY log_offset)
)
SELECT imb, (row_number() OVER arrival)::INTEGER AS version, log_offset AS from_offset,
    lead(log_offset) OVER arrival AS to_offset, * EXCLUDE (imb, log_offset, whole)
FROM changes
WINDOW arrival AS (PARTITION BY imb ORDER BY log_offset)
