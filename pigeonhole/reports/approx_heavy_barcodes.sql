SELECT imb, count(*) AS approx_scans, (sum(count(*)) OVER ())::BIGINT AS total_scans
FROM delivery_scans
GROUP BY imb
QUALIFY approx_scans * 1000 >= total_scans
