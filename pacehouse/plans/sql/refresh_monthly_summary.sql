WITH moved AS (SELECT * FROM ${rows_deleted_by_load} UNION ALL SELECT * FROM staged_activities),
loaded AS ${upsert_staging_to_production},
touched AS (WITH activities AS (FROM moved) FROM ${athlete_monthly_summary}),
rebuilt AS (WITH activities AS (FROM loaded) FROM ${athlete_monthly_summary})
SELECT
    athlete_id, activity_month,
    CASE
        WHEN former.run_count IS NULL THEN 'insert'
        WHEN rebuilt.run_count IS NULL THEN 'delete'
        ELSE 'update'
    END AS change_kind,
    coalesce(rebuilt.run_count, 0) AS run_count,
    rebuilt.miles, rebuilt.hours, rebuilt.avg_kudos
FROM touched
LEFT JOIN ${athlete_monthly_summary} AS former USING (athlete_id, activity_month)
LEFT JOIN rebuilt USING (athlete_id, activity_month)
