WITH cells AS (
    FROM (
        SELECT is_staged, distance, moving_time, average_speed, kudos_count::DOUBLE AS kudos_count
        FROM (
            SELECT true AS is_staged, * FROM staged_activities
            UNION ALL
            SELECT false, * FROM activities
        )
        WHERE type = 'Run'
    ) UNPIVOT (value FOR metric IN (distance, moving_time, average_speed, kudos_count))
),
shares AS (
    SELECT
        metric, is_staged,
        count(*) FILTER (is_staged) OVER so_far
            / nullif(count(*) FILTER (is_staged) OVER whole, 0) AS batch_share,
        count(*) FILTER (NOT is_staged) OVER so_far
            / nullif(count(*) FILTER (NOT is_staged) OVER whole, 0) AS history_share
    FROM cells
    WINDOW whole AS (PARTITION BY metric), so_far AS (PARTITION BY metric ORDER BY value)
)
SELECT
    metric,
    count(*) FILTER (is_staged) AS batch_values,
    count(*) FILTER (NOT is_staged) AS history_values,
    max(abs(batch_share - history_share)) AS max_gap,
    1.224 * sqrt((batch_values + history_values) / nullif(batch_values * history_values, 0))
        AS threshold,
    coalesce(max_gap <= threshold, false) AS passed
FROM (SELECT unnest(['distance', 'moving_time', 'average_speed', 'kudos_count']) AS metric)
LEFT JOIN shares USING (metric)
GROUP BY metric
