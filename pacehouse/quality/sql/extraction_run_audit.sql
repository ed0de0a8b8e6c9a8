WITH pages AS (
    SELECT
        athlete_id, run_at, page, page_kind,
        start_date > min(start_date) OVER (
            PARTITION BY athlete_id, run_at
            ORDER BY page RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS is_out_of_order
    FROM ${page_documents}
    LEFT JOIN (SELECT request_id, start_date FROM ${flattened_documents}) USING (request_id)
)
SELECT
    athlete_id, run_at,
    count(*) AS request_count,
    count(*) FILTER (page_kind = 'document') AS document_count,
    count(*) FILTER (page_kind = 'empty') AS empty_count,
    count(*) FILTER (page_kind = 'failed') AS failed_count,
    max(page) AS last_page,
    greatest(last_page, 0) - count(DISTINCT page) FILTER (page_kind != 'failed' AND page >= 1)
        AS missing_pages,
    count(*) FILTER (is_out_of_order) AS out_of_order
FROM pages
GROUP BY athlete_id, run_at
