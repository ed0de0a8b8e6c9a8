WITH measured AS (
    SELECT
        is_staged, type, start_date,
        COLUMNS(* EXCLUDE (
            is_staged, id, name, type, workout_type, location_country, start_date, timezone,
            lat, lng, athlete_id
        ))::DOUBLE
    FROM (
        SELECT true AS is_staged, * FROM staged_activities
        UNION ALL
        SELECT false, * FROM activities WHERE start_date IS NOT NULL
    )
    WHERE type IS NOT NULL
),
cells AS (
    FROM measured
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (is_staged, type, start_date))))
),
weeks AS (
    SELECT type, metric, avg(value) AS weekly_mean
    FROM cells
    WHERE NOT is_staged
    GROUP BY type, metric, date_trunc('week', start_date)
),
compared AS (
    SELECT
        type, metric, batch_mean,
        count(weekly_mean) AS history_weeks,
        avg(weekly_mean) AS history_mean,
        if(stddev_samp(weekly_mean) >= 1e-9, stddev_samp(weekly_mean), NULL) AS deviation,
        abs(batch_mean - history_mean) / deviation AS score
    FROM (SELECT type, metric, avg(value) AS batch_mean FROM cells WHERE is_staged GROUP BY ALL)
    LEFT JOIN weeks USING (type, metric)
    GROUP BY type, metric, batch_mean
)
SELECT
    * EXCLUDE (deviation, score),
    if(score < 1e-9, 0, score) AS z_score,
    coalesce(score <= 1.645, false) AS passed
FROM compared
