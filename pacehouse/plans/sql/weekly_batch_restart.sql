WITH loaded AS (
    SELECT
        athlete_id,
        count(*) AS production_rows,
        count(*) - count(id) AS null_id_rows,
        sum(kudos_count)::BIGINT AS total_kudos
    FROM ${production_after_weekly_job}
    GROUP BY ALL
),
logged AS (
    SELECT athlete_id, count(*) AS log_rows, max(last_updated) AS watermark
    FROM (
        SELECT athlete_id, last_updated FROM last_extracted
        UNION ALL
        SELECT DISTINCT athlete_id, run_at FROM ${documents_at_watermark} WHERE is_extracted
    )
    GROUP BY ALL
)
SELECT
    athlete_id,
    coalesce(production_rows, 0) AS production_rows,
    coalesce(null_id_rows, 0) AS null_id_rows,
    coalesce(total_kudos, 0) AS total_kudos,
    coalesce(log_rows, 0) AS log_rows,
    coalesce(watermark, TIMESTAMP '1900-01-01') AS watermark
FROM loaded FULL JOIN logged USING (athlete_id)
