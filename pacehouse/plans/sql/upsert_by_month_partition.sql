WITH sides AS (
    SELECT 'before' AS side, * FROM activities
    UNION ALL
    SELECT 'deleted', * FROM ${rows_deleted_by_load}
    UNION ALL
    SELECT 'inserted', * FROM staged_activities
    UNION ALL
    SELECT 'after', * FROM ${upsert_staging_to_production}
)
SELECT
    date_trunc('month', start_date)::DATE AS activity_month,
    count(*) FILTER (side = 'before') AS rows_before,
    count(*) FILTER (side = 'deleted') AS rows_deleted,
    count(*) FILTER (side = 'inserted') AS rows_inserted,
    count(*) FILTER (side = 'after') AS rows_after,
    coalesce(sum(kudos_count) FILTER (side = 'after'), 0)::BIGINT AS kudos_after,
    CASE
        WHEN rows_before = 0 THEN 'created'
        WHEN rows_after = 0 THEN 'dropped'
        WHEN rows_deleted = 0 AND rows_inserted = 0 THEN 'untouched'
        ELSE 'rewritten'
    END AS outcome
FROM sides
GROUP BY activity_month
