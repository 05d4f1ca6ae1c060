SELECT DISTINCT request_id,
    concat_ws(', ', nullif(address_line_1, ''), nullif(address_line_2, ''), nullif(city, ''),
              nullif(state, ''), nullif(zip_code, '')) AS address_text
FROM mailpiece_intake
