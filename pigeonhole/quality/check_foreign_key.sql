SELECT delivery_scan_id, imb,
    rtrim(imb) IN (SELECT rtrim(imb) FROM mailpieces) AS matches_if_trimmed
FROM delivery_scans ANTI JOIN mailpieces USING (imb)
