WITH weeks AS ${athlete_weeks},
known AS (
    SELECT
        own.*,
        count(earlier.week_start) AS earlier_weeks,
        abs(own.activity_count - avg(earlier.activity_count)) AS count_gap,
        stddev_samp(earlier.activity_count) AS count_std,
        abs(own.avg_kudos - avg(earlier.avg_kudos)) AS kudos_gap,
        stddev_samp(earlier.avg_kudos) AS kudos_std
    FROM weeks AS own
    LEFT JOIN weeks AS earlier
        ON earlier.athlete_id = own.athlete_id AND earlier.week_start < own.week_start
    GROUP BY own.athlete_id, own.week_start, own.activity_count, own.avg_kudos
)
SELECT
    athlete_id, week_start, activity_count, avg_kudos, earlier_weeks,
    CASE WHEN count_std >= 1e-9 THEN if(count_gap / count_std < 1e-9, 0, count_gap / count_std) END
        AS count_z,
    CASE WHEN kudos_std >= 1e-9 THEN if(kudos_gap / kudos_std < 1e-9, 0, kudos_gap / kudos_std) END
        AS kudos_z,
    coalesce(count_z > 1.645 OR kudos_z > 1.645, false) AS alert
FROM known
