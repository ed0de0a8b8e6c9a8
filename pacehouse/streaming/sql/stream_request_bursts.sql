WITH marked AS (
    SELECT *, fetched_at > lag(fetched_at) OVER in_order + INTERVAL 10 MINUTE AS after_pause
    FROM api_pages
    WINDOW in_order AS (PARTITION BY athlete_id ORDER BY fetched_at)
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER in_order AS burst
    FROM marked
    WINDOW in_order AS (PARTITION BY athlete_id ORDER BY fetched_at)
)
SELECT
    athlete_id,
    min(fetched_at) AS burst_start,
    max(fetched_at) AS burst_end,
    count(*) AS request_count,
    min(page) AS first_page,
    max(page) AS last_page
FROM numbered
GROUP BY athlete_id, burst
