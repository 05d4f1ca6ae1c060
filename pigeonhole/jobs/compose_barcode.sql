SELECT mailpiece_id,
    lpad((abs(mailpiece_id::HUGEINT) % 1000000000)::VARCHAR, 9, '0') AS serial,
    right(repeat('0', 11) || regexp_replace(zip_code, '[^0-9]', '', 'g'), 11) AS routing,
    '00' || '700' || '123456' || serial || routing AS barcode
FROM mailpieces
