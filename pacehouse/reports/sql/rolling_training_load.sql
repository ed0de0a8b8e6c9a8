WITH days AS (
    SELECT athlete_id, start_date::DATE AS activity_day, coalesce(sum(moving_time), 0) AS seconds
    FROM activities
    WHERE start_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    own.athlete_id, own.activity_day,
    own.seconds / 3600 AS day_hours,
    sum(other.seconds) FILTER (own.activity_day - other.activity_day < 7) / 3600 AS hours_7d,
    sum(other.seconds) / 3600 AS hours_28d,
    4 * hours_7d / nullif(hours_28d, 0) AS load_ratio
FROM days AS own
JOIN days AS other
    ON other.athlete_id = own.athlete_id AND own.activity_day - other.activity_day BETWEEN 0 AND 27
GROUP BY own.athlete_id, own.activity_day, own.seconds
