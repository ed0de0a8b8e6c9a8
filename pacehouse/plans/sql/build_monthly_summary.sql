SELECT
    date_trunc('month', start_date)::DATE AS activity_month,
    round(sum(distance) / 1609)::BIGINT AS total_miles_ran,
    round(sum(moving_time) / 3600)::BIGINT AS total_running_time_hours,
    round(sum(total_elevation_gain))::BIGINT AS total_elevation_gain_meters,
    sum(athlete_count)::BIGINT AS total_people_ran_with,
    round(avg(athlete_count))::BIGINT AS avg_people_ran_with,
    round(avg(kudos_count)::DECIMAL(30, 12), 1)::DOUBLE AS avg_kudos,
    round(stddev_samp(kudos_count)::DECIMAL(30, 12), 1)::DOUBLE AS std_kudos
FROM activities
WHERE type = 'Run'
GROUP BY ALL
