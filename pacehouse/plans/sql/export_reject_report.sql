SELECT line_id, export_date, athlete_id, reason, bad_column, bad_text
FROM ${judged_records}
WHERE reason IS NOT NULL
