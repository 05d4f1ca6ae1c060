WITH drawn AS (
    SELECT imb, outcome, sha256(imb) AS ticket, count(*) OVER (PARTITION BY outcome) AS population
    FROM (SELECT imb, upper(trim(outcome)) AS outcome FROM ${document_outcomes})
    QUALIFY row_number() OVER (PARTITION BY outcome ORDER BY ticket) <= 20
)
SELECT *, population / count(*) OVER (PARTITION BY outcome) AS weight FROM drawn
