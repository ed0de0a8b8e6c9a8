WITH recordings AS (
    SELECT DISTINCT
        athlete_id, id, start_date,
        epoch_us(start_date) AS starts,
        starts + elapsed_time * 1e6 AS ends
    FROM activities
    WHERE id IS NOT NULL AND start_date IS NOT NULL AND elapsed_time > 0
),
openers AS (
    SELECT DISTINCT athlete_id, start_date AS group_start
    FROM recordings AS own
    WHERE NOT EXISTS (
        FROM recordings AS other
        WHERE other.athlete_id = own.athlete_id
            AND other.starts < own.starts AND own.starts < other.ends
    )
)
SELECT
    recordings.athlete_id, group_start,
    (max(ends) - min(starts)) / 1e6 AS span_seconds,
    count(DISTINCT id) AS id_count,
    min(id) AS first_id
FROM recordings
ASOF JOIN openers ON recordings.athlete_id = openers.athlete_id AND start_date >= group_start
GROUP BY ALL
HAVING id_count > 1
