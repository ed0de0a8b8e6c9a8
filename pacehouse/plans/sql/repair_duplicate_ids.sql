SELECT *, count(*) OVER (PARTITION BY id) AS copies
FROM activities
WHERE id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY id
    -- Nulls sort last in both directions.
    ORDER BY kudos_count DESC, name DESC, distance DESC, moving_time DESC, elapsed_time DESC,
        total_elevation_gain DESC, type DESC, workout_type DESC, location_country DESC,
        achievement_count DESC, comment_count DESC, athlete_count DESC, average_speed DESC,
        max_speed DESC, average_cadence DESC, average_temp DESC, average_heartrate DESC,
        max_heartrate DESC, suffer_score DESC, start_date DESC, timezone DESC, lat DESC, lng DESC,
        athlete_id DESC
)
