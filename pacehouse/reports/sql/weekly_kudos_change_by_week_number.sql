SELECT
    weekofyear(start_date)::INTEGER AS week_of_year,
    workout_type,
    sum(kudos_count)::BIGINT AS total_kudos,
    lag(total_kudos) OVER by_week AS previous_week_total_kudos,
    coalesce(round(
        100 * (total_kudos - previous_week_total_kudos) / nullif(previous_week_total_kudos, 0)
    ), 0)::BIGINT AS percent_kudos_change
FROM activities
WHERE type = 'Run' AND year(start_date) = 2022
GROUP BY week_of_year, workout_type
WINDOW by_week AS (PARTITION BY workout_type ORDER BY week_of_year)
