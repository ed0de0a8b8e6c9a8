WITH RECURSIVE placed AS (
    SELECT floor(lat * 64)::INTEGER AS y, floor(lng * 64)::INTEGER AS x, athlete_id, kudos_count
    FROM ${placed_activities}
),
busy AS (SELECT y, x FROM placed GROUP BY y, x HAVING count(*) >= 5),
reached (y, x, origin) AS (
    SELECT y, x, [y, x] FROM busy
    UNION
    SELECT busy.y, busy.x, origin
    FROM (SELECT unnest([y - 1, y, y + 1]) AS y, x, origin FROM reached) AS near
    JOIN busy ON busy.y = near.y AND abs(busy.x - near.x) <= 1 AND [busy.y, busy.x] > origin
)
SELECT
    region[1] AS region_y,
    region[2] AS region_x,
    count(DISTINCT [y, x]) AS cell_count,
    count(*) AS activity_count,
    count(DISTINCT athlete_id) AS athletes,
    avg(kudos_count) AS avg_kudos
FROM placed JOIN (SELECT y, x, min(origin) AS region FROM reached GROUP BY ALL) USING (y, x)
GROUP BY region
