SELECT
    avg(activity_count) AS count_mean,
    stddev_samp(activity_count) AS count_std,
    avg(avg_kudos) AS kudos_mean,
    stddev_samp(avg_kudos) AS kudos_std
FROM ${weekly_activity_history}
