SELECT
    date_trunc('week', start_date)::DATE AS week_start,
    count(*) AS activity_count,
    avg(kudos_count) AS avg_kudos
FROM activities
GROUP BY ALL
