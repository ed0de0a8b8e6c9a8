WITH rebuilt AS (
    SELECT
        date_trunc('week', start_date)::DATE AS week_start,
        count(*) AS activity_count,
        count(kudos_count) AS kudos_values,
        coalesce(sum(kudos_count), 0)::BIGINT AS kudos_sum,
        avg(kudos_count) AS avg_kudos
    FROM ${upsert_staging_to_production}
    GROUP BY ALL
)
SELECT rebuilt.*, rebuilt.activity_count - coalesce(former.activity_count, 0) AS count_change
FROM rebuilt
LEFT JOIN ${weekly_activity_history} AS former
    ON former.week_start IS NOT DISTINCT FROM rebuilt.week_start
