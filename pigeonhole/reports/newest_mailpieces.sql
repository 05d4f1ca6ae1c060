SELECT (row_number() OVER (ORDER BY mailpiece_id DESC))::INTEGER AS position, *
FROM mailpieces
QUALIFY position <= 5
