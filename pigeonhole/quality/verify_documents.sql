WITH sides AS (
    SELECT imb, to_json(d) AS has, to_json(e) AS wants,
        coalesce([to_json(scan)::VARCHAR FOR scan IN d.scans], []) AS has_scans,
        coalesce([to_json(scan)::VARCHAR FOR scan IN e.scans], []) AS wants_scans
    FROM (SELECT *, address.* FROM stored_documents) d
    JOIN (SELECT *, address.* FROM ${source_documents}) e USING (imb)
), findings AS (
    SELECT imb,
        [field FOR field IN ['address_line_1', 'address_line_2', 'city', 'cust_id',
                             'delivery_sla_date', 'mailpiece_id', 'name', 'print_sla_date', 'state',
                             'statement_gen_date', 'zip_code']
         IF json_extract(has, field)::VARCHAR <> json_extract(wants, field)::VARCHAR]
            AS wrong_fields,
        len(wants_scans) - len(list_intersect(wants_scans, has_scans)) AS missing_scans,
        len(has_scans) - len(list_intersect(wants_scans, has_scans)) AS extra_scans,
        missing_scans + extra_scans = 0 AND has_scans <> wants_scans AS misordered
    FROM sides
)
FROM findings WHERE wrong_fields <> [] OR missing_scans + extra_scans > 0 OR misordered
