WITH messages AS (
    SELECT DISTINCT
        id, received_at, message_id, name, type, workout_type, distance, start_date,
        (name, type, workout_type, distance, start_date) AS state
    FROM activity_feed
    WHERE id IS NOT NULL
),
compared AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER in_order AS opens
    FROM messages
    WINDOW in_order AS (PARTITION BY id ORDER BY received_at, message_id)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER in_order AS number
    FROM compared
    WINDOW in_order AS (PARTITION BY id ORDER BY received_at, message_id)
)
SELECT
    id, number::INTEGER AS version_number, name, type, workout_type, distance, start_date,
    min(received_at) AS valid_from,
    lead(valid_from) OVER (PARTITION BY id ORDER BY number) AS valid_to,
    count(*) AS message_count
FROM numbered
GROUP BY id, number, name, type, workout_type, distance, start_date
