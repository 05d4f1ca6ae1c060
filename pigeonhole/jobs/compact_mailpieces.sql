WITH piece_records AS ${logged_pieces}
FROM ${piece_states}
