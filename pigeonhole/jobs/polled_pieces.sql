-- The records that the next poll appends to the log, with offsets above any that it can hold.
SELECT mailpiece_id::HUGEINT + (1::HUGEINT << 64) AS log_offset, * FROM ${snapshot_mailpieces}
WHERE coalesce(mailpiece_id > (SELECT max(mailpiece_id) FROM ${logged_pieces}), true)
