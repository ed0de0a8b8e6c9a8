WITH cells AS (
    FROM (
        SELECT
            workout_type, kudos_count,
            COLUMNS([
                'distance', 'total_elevation_gain', 'average_speed', 'suffer_score',
                'achievement_count', 'athlete_count'
            ])::DOUBLE
        FROM activities
        WHERE type = 'Run'
    ) UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (workout_type, kudos_count))))
),
fitted AS (
    SELECT
        workout_type, metric,
        count(kudos_count + value) AS pair_count,
        count(DISTINCT value) FILTER (kudos_count IS NOT NULL) > 1
            AND count(DISTINCT kudos_count) FILTER (value IS NOT NULL) > 1 AS both_vary,
        corr(kudos_count, value) AS r,
        regr_slope(kudos_count, value) AS b
    FROM cells
    GROUP BY ALL
)
SELECT
    workout_type, metric, pair_count,
    CASE WHEN both_vary THEN if(abs(r) <= 1e-12, 0, r) END AS correlation,
    CASE WHEN both_vary THEN if(abs(b) <= 1e-12, 0, b) END AS slope
FROM fitted
