WITH RECURSIVE clipping AS (
    SELECT athlete_id, count(*) AS all_weeks, list(activity_count) AS kept, 0 AS removals
    FROM ${athlete_weeks}
    GROUP BY athlete_id
    UNION ALL
    SELECT athlete_id, all_weeks, fewer, removals + 1
    FROM (
        SELECT
            *,
            list_avg(kept) AS centre,
            3 * list_stddev_samp(kept) + 1e-9 AS reach,
            list_filter(kept, lambda value: abs(value - centre) <= reach) AS fewer
        FROM clipping
    )
    WHERE len(kept) > 1 AND len(fewer) < len(kept)
)
SELECT DISTINCT ON (athlete_id)
    athlete_id,
    len(kept) AS kept_weeks,
    all_weeks - len(kept) AS removed_weeks,
    removals AS rounds,
    list_avg(kept) AS baseline_mean,
    list_stddev_samp(kept) AS baseline_std
FROM clipping
ORDER BY removals DESC
