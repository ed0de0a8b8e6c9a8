WITH documents AS ${documents_at_watermark},
known AS (
    SELECT id FROM documents WHERE is_extracted
    UNION SELECT id FROM activities
    UNION SELECT id FROM staged_activities
    UNION SELECT id FROM ${good_records}
)
SELECT
    athlete_id, id,
    max(start_date) AS start_date,
    if(max(start_date) <= watermark, 'behind_watermark', 'beyond_stop') AS reason
FROM documents ANTI JOIN known USING (id)
WHERE id IS NOT NULL
GROUP BY athlete_id, id, watermark
