-- DuckDB's lower() drops the dot of a capital İ, which Unicode's full mapping keeps.
SELECT
    nullif(lower(replace(trim(location_country, ' '), 'İ', 'i' || chr(775))), '') AS country,
    date_trunc('month', start_date)::DATE AS activity_month,
    count(*) AS activity_count,
    count(DISTINCT athlete_id) AS athletes,
    coalesce(sum(kudos_count), 0)::BIGINT AS total_kudos,
    avg(kudos_count) AS avg_kudos,
    total_kudos / nullif(sum(total_kudos) OVER (PARTITION BY activity_month), 0) AS kudos_share
FROM activities
WHERE start_date IS NOT NULL
GROUP BY country, activity_month
