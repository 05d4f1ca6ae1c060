WITH pairs AS (
    SELECT v AS this, lag(v) OVER (PARTITION BY imb ORDER BY log_offset) AS that
    FROM ${logged_documents} v
), compared AS (
    SELECT *, coalesce(len(that.scans), 0) AS had, coalesce(len(this.scans), 0) AS has,
        [field FOR field IN ['address', 'cust_id', 'delivery_sla_date', 'mailpiece_id', 'name',
                             'print_sla_date', 'scans', 'statement_gen_date']
         IF json_extract(to_json(this), field)::VARCHAR
            <> json_extract(to_json(that), field)::VARCHAR] AS changed_fields
    FROM pairs
)
SELECT this.log_offset, this.imb,
    CASE
        WHEN that.imb IS NULL THEN 'first'
        WHEN changed_fields = [] THEN 'repeat'
        WHEN changed_fields = ['scans'] AND has > had
            AND (had = 0 OR this.scans[1:had] IS NOT DISTINCT FROM that.scans) THEN 'scans_appended'
        ELSE 'revised'
    END AS change,
    changed_fields, (has - had)::INTEGER AS scans_added
FROM compared
