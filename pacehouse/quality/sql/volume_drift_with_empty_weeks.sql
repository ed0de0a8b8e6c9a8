WITH weeks AS ${athlete_weeks},
calendar AS (
    SELECT
        athlete_id,
        unnest(generate_series(
            min(week_start), (SELECT max(week_start) FROM weeks), INTERVAL 7 DAY
        ))::DATE AS week_start
    FROM weeks
    GROUP BY athlete_id
),
history AS (
    SELECT
        athlete_id,
        count(*) AS history_weeks,
        count(*) - count(activity_count) AS empty_weeks,
        avg(coalesce(activity_count, 0)) AS history_mean,
        stddev_samp(coalesce(activity_count, 0)) AS history_std,
        (SELECT count(*) FROM staged_activities WHERE athlete_id = calendar.athlete_id)
            AS staged_rows
    FROM calendar LEFT JOIN weeks USING (athlete_id, week_start)
    GROUP BY athlete_id
)
SELECT
    *,
    abs(staged_rows - history_mean) / nullif(history_std, 0) AS z_score,
    coalesce(z_score <= 1.645, false) AS passed
FROM history
