WITH fed AS (
    SELECT DISTINCT ON (athlete_id, id) *
    FROM activity_feed
    WHERE id IS NOT NULL
    ORDER BY received_at DESC, message_id DESC
),
exported AS (
    SELECT DISTINCT ON (athlete_id, id) *
    FROM ${good_records}
    WHERE id IS NOT NULL
    ORDER BY export_date DESC, line_id DESC
)
SELECT
    athlete_id,
    count(*) FILTER (line_id IS NULL) AS feed_only,
    count(*) FILTER (message_id IS NULL) AS exports_only,
    count(*) FILTER (fed.id = exported.id) AS in_both,
    count(*) FILTER (fed.id = exported.id AND fed.start_date IS DISTINCT FROM exported.start_date)
        AS start_differs,
    coalesce(sum(fed.kudos_count::BIGINT - exported.kudos_count), 0)::BIGINT AS kudos_gap
FROM fed FULL JOIN exported USING (athlete_id, id)
GROUP BY athlete_id
