-- Every landed page with its kind and, if it has one, its document.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS value FROM api_pages
)
SELECT
    request_id, athlete_id, run_at, page, fetched_at,
    CASE
        WHEN json_type(value) = 'ARRAY' AND json_type(value, '$[0]') = 'OBJECT' THEN 'document'
        WHEN json_type(value) = 'ARRAY' AND json_array_length(value) = 0 THEN 'empty'
        ELSE 'failed'
    END AS page_kind,
    CASE WHEN page_kind = 'document' THEN json_extract(value, '$[0]') END AS document
FROM parsed
