-- Every document with its athlete's watermark, and whether its run reaches it.
SELECT
    document.*,
    coalesce(log.last_updated, TIMESTAMP '1900-01-01') AS watermark,
    count(*) FILTER (start_date <= watermark)
        OVER (PARTITION BY athlete_id, run_at ORDER BY page) = 0 AS is_extracted
FROM ${flattened_documents} AS document
LEFT JOIN (
    SELECT athlete_id, max(last_updated) AS last_updated FROM last_extracted GROUP BY athlete_id
) AS log USING (athlete_id)
