WITH weeks AS (
    SELECT
        athlete_id, workout_type,
        date_trunc('week', start_date)::DATE AS week_start,
        coalesce(sum(kudos_count), 0)::BIGINT AS total_kudos
    FROM activities
    WHERE type = 'Run' AND start_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    own.*,
    coalesce(previous.total_kudos, 0) AS previous_week_kudos,
    100 * (own.total_kudos - previous_week_kudos) / nullif(previous_week_kudos, 0) AS percent_change
FROM weeks AS own
LEFT JOIN weeks AS previous
    ON previous.athlete_id = own.athlete_id
    AND previous.workout_type IS NOT DISTINCT FROM own.workout_type
    AND previous.week_start = own.week_start - 7
