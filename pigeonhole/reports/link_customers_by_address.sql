WITH RECURSIVE residents AS (
    SELECT DISTINCT cust_id, zip5, address_line_1, address_line_2 FROM ${addressed_pieces}
), neighbours AS (
    SELECT DISTINCT a.cust_id, b.cust_id AS neighbour
    FROM residents a JOIN residents b USING (zip5, address_line_1, address_line_2)
    WHERE address_line_1 <> ''
), reach AS (
    SELECT cust_id, cust_id AS origin FROM residents
    UNION
    SELECT neighbour, origin FROM reach JOIN neighbours USING (cust_id) WHERE origin < neighbour
)
SELECT cust_id, min(origin) AS group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM reach
GROUP BY cust_id
