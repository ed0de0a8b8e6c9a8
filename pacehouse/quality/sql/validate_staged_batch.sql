WITH drift (check_name, batch_value, history_mean, history_std) AS (
    SELECT 'weekly_count', (SELECT count(*)::DOUBLE FROM staged_activities), count_mean, count_std
    FROM ${weekly_baseline}
    UNION ALL
    SELECT 'weekly_kudos', (SELECT avg(kudos_count) FROM staged_activities), kudos_mean, kudos_std
    FROM ${weekly_baseline}
)
SELECT
    *,
    abs(batch_value - history_mean) / nullif(history_std, 0) AS result,
    1.645::DOUBLE AS threshold,
    coalesce(result <= threshold, false) AS passed
FROM drift
UNION ALL
SELECT 'duplicate_ids', NULL, NULL, NULL, count(*), 0, count(*) = 0
FROM ${duplicate_activity_ids}
WHERE table_name = 'activities'
