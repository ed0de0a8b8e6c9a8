WITH gates AS (
    SELECT
        athlete_id,
        sum(copies)::BIGINT AS staged_rows,
        count(*) FILTER (copies > 1) AS duplicate_ids,
        if(duplicate_ids = 0, 'loaded', 'held') AS status
    FROM (SELECT athlete_id, id, count(*) AS copies FROM staged_activities GROUP BY ALL)
    GROUP BY athlete_id
),
loaded AS (
    SELECT athlete_id, id
    FROM staged_activities JOIN gates USING (athlete_id)
    WHERE status = 'loaded'
),
afterwards AS (
    SELECT athlete_id FROM activities ANTI JOIN loaded USING (id)
    UNION ALL
    SELECT athlete_id FROM loaded
)
SELECT
    *,
    (SELECT count(*) FROM activities WHERE athlete_id = gates.athlete_id) AS rows_before,
    (SELECT count(*) FROM afterwards WHERE athlete_id = gates.athlete_id) AS rows_after
FROM gates
