WITH steps AS (
    SELECT *, kudos_count::BIGINT - lag(kudos_count, 1, 0) OVER in_order AS step
    FROM ${stream_drop_redeliveries}
    WHERE id IS NOT NULL AND kudos_count IS NOT NULL
    WINDOW in_order AS (PARTITION BY id ORDER BY received_at, message_id)
)
SELECT
    athlete_id,
    received_at::DATE AS received_day,
    count(*) AS message_count,
    sum(greatest(step, 0))::BIGINT AS kudos_gained,
    sum(greatest(-step, 0))::BIGINT AS kudos_lost
FROM steps
GROUP BY ALL
