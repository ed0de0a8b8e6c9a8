WITH arrivals AS (
    SELECT athlete_id, id, date_trunc('week', min(received_at))::DATE AS week_start
    FROM activity_feed ANTI JOIN activities USING (id)
    WHERE id IS NOT NULL
    GROUP BY ALL
)
SELECT
    athlete_id, week_start, new_count,
    abs(new_count - count_mean) / count_std AS z_score,
    CASE WHEN z_score IS NULL THEN 'unknown' WHEN z_score > 1.645 THEN 'alert' ELSE 'ok' END
        AS status
FROM (SELECT athlete_id, week_start, count(*) AS new_count FROM arrivals GROUP BY ALL)
LEFT JOIN ${athlete_baselines} USING (athlete_id)
