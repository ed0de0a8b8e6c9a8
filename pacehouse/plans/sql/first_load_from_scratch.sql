WITH loaded AS (
    SELECT *
    FROM ${flattened_documents}
    QUALIFY 0 = count(*) FILTER (start_date <= TIMESTAMP '2016-01-01')
        OVER (PARTITION BY athlete_id, run_at ORDER BY page)
)
SELECT
    athlete_id,
    count(request_id) AS loaded_rows,
    count(DISTINCT id) AS distinct_ids,
    min(start_date) AS first_start,
    max(start_date) AS last_start,
    greatest(max(run_at), TIMESTAMP '2016-01-01') AS watermark
FROM (SELECT DISTINCT athlete_id FROM api_pages) LEFT JOIN loaded USING (athlete_id)
GROUP BY ALL
