-- The readable records of the document changelog that have a barcode, decoded.
SELECT log_offset, unnest(json_transform(object, '{
    "imb": "VARCHAR", "mailpiece_id": "BIGINT", "cust_id": "BIGINT", "name": "VARCHAR",
    "address": {"address_line_1": "VARCHAR", "address_line_2": "VARCHAR", "city": "VARCHAR",
                "state": "VARCHAR", "zip_code": "VARCHAR"},
    "statement_gen_date": "BIGINT", "print_sla_date": "BIGINT", "delivery_sla_date": "BIGINT",
    "scans": [{"delivery_scan_id": "BIGINT", "scan_datetime": "BIGINT", "scan_zipcode": "VARCHAR",
               "delivery_status": "VARCHAR", "is_returned": "BOOLEAN", "is_forwarded": "BOOLEAN",
               "forwarded_address": "VARCHAR", "return_start_date": "BIGINT",
               "forward_start_date": "BIGINT"}]}'))
FROM ${judged_records}
WHERE log_name = 'document_log' AND fault IS NULL AND (object ->> '$.imb') IS NOT NULL
