WITH entries AS (
    SELECT *, lag(last_updated) OVER (PARTITION BY athlete_id ORDER BY last_updated) AS previous
    FROM last_extracted
),
athletes AS (
    SELECT
        known.athlete_id,
        count(entries.athlete_id) AS log_rows,
        min(last_updated) AS first_updated,
        coalesce(max(last_updated), TIMESTAMP '1900-01-01') AS watermark,
        nullif(max(epoch_us(last_updated) - epoch_us(previous)), 0) // 1000000
            AS longest_gap_seconds
    FROM (SELECT athlete_id FROM last_extracted UNION SELECT athlete_id FROM activities) AS known
    LEFT JOIN entries USING (athlete_id)
    GROUP BY ALL
)
SELECT
    *,
    (
        SELECT count(*) FROM activities
        WHERE athlete_id = athletes.athlete_id AND start_date > watermark
    ) AS rows_after_watermark
FROM athletes
