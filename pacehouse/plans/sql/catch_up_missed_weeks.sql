WITH records AS ${good_records}
SELECT * FROM activities ANTI JOIN records USING (id)
UNION ALL
SELECT * EXCLUDE (line_id, export_date)
FROM records
QUALIFY id IS NULL OR export_date = max(export_date) OVER (PARTITION BY id)
