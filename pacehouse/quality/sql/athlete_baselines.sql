-- A deviation that is only noise is null.
SELECT
    athlete_id,
    count(*) AS history_weeks,
    avg(activity_count) AS count_mean,
    if(stddev_samp(activity_count) >= 1e-9, stddev_samp(activity_count), NULL) AS count_std,
    avg(avg_kudos) AS kudos_mean,
    if(stddev_samp(avg_kudos) >= 1e-9, stddev_samp(avg_kudos), NULL) AS kudos_std
FROM ${athlete_weeks}
GROUP BY ALL
