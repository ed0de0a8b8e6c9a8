WITH runs AS (
    SELECT athlete_id, year(start_date)::INTEGER AS activity_year, id, max(kudos_count) AS kudos
    FROM activities
    WHERE type = 'Run' AND id IS NOT NULL AND start_date IS NOT NULL AND kudos_count IS NOT NULL
    GROUP BY ALL
)
SELECT
    athlete_id, activity_year,
    row_number() OVER (PARTITION BY athlete_id, activity_year ORDER BY kudos DESC, id)::INTEGER
        AS kudos_rank,
    id,
    kudos AS kudos_count
FROM runs
QUALIFY kudos_rank <= 3
