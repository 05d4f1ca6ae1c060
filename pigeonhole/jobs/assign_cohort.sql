SELECT mailpiece_id, imb, ((mailpiece_id % 100 + 100) % 100)::INTEGER AS slot,
    len([first_slot FOR first_slot IN [0, 50, 60, 75, 85, 95] IF first_slot <= slot])::INTEGER
        AS cohort
FROM mailpieces
