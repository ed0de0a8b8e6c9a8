WITH RECURSIVE starts AS (
    SELECT DISTINCT
        athlete_id,
        time_bucket(INTERVAL 15 MINUTE, start_date) AS quarter,
        floor(lat * 256) AS y,
        floor(lng * 256) AS x
    FROM ${placed_activities}
    WHERE type = 'Run' AND athlete_count > 1
),
partners AS (
    SELECT DISTINCT own.athlete_id, other.athlete_id AS partner
    FROM starts AS own JOIN starts AS other USING (quarter, y, x)
    WHERE own.athlete_id != other.athlete_id
),
reached (athlete_id, origin) AS (
    SELECT athlete_id, athlete_id FROM partners
    UNION
    SELECT partner, origin FROM reached JOIN partners USING (athlete_id) WHERE partner > origin
)
SELECT athlete_id, partner_count, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT athlete_id, count(*) AS partner_count FROM partners GROUP BY ALL)
JOIN (SELECT athlete_id, min(origin) AS group_id FROM reached GROUP BY ALL) USING (athlete_id)
