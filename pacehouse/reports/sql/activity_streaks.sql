WITH marked AS (
    SELECT *, (week_start - 7) IS DISTINCT FROM lag(week_start) OVER in_order AS opens
    FROM ${athlete_weeks}
    WINDOW in_order AS (PARTITION BY athlete_id ORDER BY week_start)
),
streaks AS (
    SELECT athlete_id, first_week, count(*) AS weeks, max(week_start) AS last_week
    FROM (
        SELECT
            *,
            max(week_start) FILTER (opens) OVER (PARTITION BY athlete_id ORDER BY week_start)
                AS first_week
        FROM marked
    )
    GROUP BY ALL
)
SELECT
    athlete_id,
    sum(weeks)::BIGINT AS active_weeks,
    count(*) AS streak_count,
    max(weeks) AS longest_weeks,
    first(first_week ORDER BY weeks DESC, first_week) AS longest_start,
    coalesce(max(weeks) FILTER (last_week = (SELECT max(last_week) FROM streaks)), 0)
        AS current_weeks
FROM streaks
GROUP BY athlete_id
