WITH scored AS (
    SELECT
        athlete_id, staged_rows, staged_avg_kudos,
        coalesce(history_weeks, 0) AS history_weeks,
        abs(staged_rows - count_mean) / count_std AS count_z,
        abs(staged_avg_kudos - kudos_mean) / kudos_std AS kudos_z
    FROM (
        SELECT athlete_id, count(*) AS staged_rows, avg(kudos_count) AS staged_avg_kudos
        FROM staged_activities
        GROUP BY ALL
    ) LEFT JOIN ${athlete_baselines} USING (athlete_id)
)
SELECT
    * REPLACE (
        if(count_z < 1e-9, 0, count_z) AS count_z, if(kudos_z < 1e-9, 0, kudos_z) AS kudos_z
    ),
    coalesce(count_z <= 1.645, false) AS count_passed,
    coalesce(kudos_z <= 1.645, false) AS kudos_passed
FROM scored
