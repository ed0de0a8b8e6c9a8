WITH placed AS ${placed_activities},
homes AS (
    SELECT athlete_id, floor(lat * 8)::INTEGER AS home_y, floor(lng * 8)::INTEGER AS home_x
    FROM placed
    GROUP BY athlete_id, home_y, home_x
    QUALIFY row_number() OVER (PARTITION BY athlete_id ORDER BY count(*) DESC, home_y, home_x) = 1
),
measured AS (
    SELECT
        *,
        radians((home_y + 0.5) / 8) AS home_lat,
        radians((home_x + 0.5) / 8 - lng) AS across,
        sin(radians(lat)) * sin(home_lat) + cos(radians(lat)) * cos(home_lat) * cos(across)
            < cos(50 / 6371) AS is_away
    FROM placed JOIN homes USING (athlete_id)
)
SELECT
    athlete_id, home_y, home_x,
    count(*) FILTER (NOT is_away) AS home_rows,
    count(*) FILTER (is_away) AS away_rows,
    avg(kudos_count) FILTER (NOT is_away) AS home_avg_kudos,
    avg(kudos_count) FILTER (is_away) AS away_avg_kudos
FROM measured
GROUP BY ALL
