FROM mailpiece_log ORDER BY log_offset LIMIT 5
