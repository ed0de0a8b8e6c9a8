SELECT document.* EXCLUDE (run_at, page, fetched_at)
FROM ${flattened_documents} AS document
LEFT JOIN (
    SELECT athlete_id, max(start_date) - INTERVAL 7 DAY AS watermark FROM activities GROUP BY ALL
) USING (athlete_id)
WHERE id IS NOT NULL AND start_date > coalesce(watermark, TIMESTAMP '1900-01-01')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, request_id DESC) = 1
