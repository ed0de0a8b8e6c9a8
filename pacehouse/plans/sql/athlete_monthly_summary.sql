SELECT
    athlete_id,
    date_trunc('month', start_date)::DATE AS activity_month,
    count(*) AS run_count,
    sum(distance) / 1609 AS miles,
    sum(moving_time) / 3600 AS hours,
    sum(total_elevation_gain)::DOUBLE AS elevation_meters,
    sum(athlete_count)::BIGINT AS people,
    avg(kudos_count) AS avg_kudos,
    stddev_samp(kudos_count) AS std_kudos
FROM activities
WHERE type = 'Run' AND start_date IS NOT NULL
GROUP BY ALL
