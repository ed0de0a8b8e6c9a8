WITH ages AS (
    SELECT id, unnest([6, 24, 168]) AS age_hours, start_date
    FROM ${latest_messages}
    WHERE start_date IS NOT NULL
)
SELECT
    *,
    (
        SELECT kudos_count
        FROM activity_feed
        WHERE id = ages.id AND kudos_count IS NOT NULL
            AND received_at <= ages.start_date + to_hours(age_hours)
        ORDER BY received_at DESC, message_id DESC
        LIMIT 1
    ) AS kudos_count,
    start_date + to_hours(age_hours) <= (SELECT max(received_at) FROM activity_feed) AS matured
FROM ages
