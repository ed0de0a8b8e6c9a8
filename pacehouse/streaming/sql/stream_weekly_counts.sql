SELECT
    week_start,
    count(DISTINCT id) AS activity_count,
    count(DISTINCT id) FILTER (received_at < week_start + 7) AS on_time_count,
    activity_count - on_time_count AS late_count
FROM (SELECT *, date_trunc('week', start_date)::DATE AS week_start FROM activity_feed)
WHERE id IS NOT NULL AND start_date IS NOT NULL
GROUP BY week_start
