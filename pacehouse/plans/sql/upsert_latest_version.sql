WITH winners AS (
    SELECT * EXCLUDE (line_id, export_date)
    FROM ${good_records}
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY export_date DESC, line_id DESC) = 1
)
SELECT * FROM activities ANTI JOIN winners USING (id)
UNION ALL
SELECT * FROM winners
