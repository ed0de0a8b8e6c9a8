WITH RECURSIVE points AS (
    SELECT row_number() OVER () AS point, lat, lng, kudos_count FROM ${placed_activities}
),
centres (moves, cluster_number, centre_lat, centre_lng, activity_count, avg_kudos) AS (
    (
        SELECT
            0,
            row_number() OVER (ORDER BY count(*) DESC, floor(lat), floor(lng))::INTEGER AS number,
            floor(lat) + 0.5, floor(lng) + 0.5, 0::BIGINT, NULL::DOUBLE
        FROM points
        GROUP BY floor(lat), floor(lng)
        QUALIFY number <= 12
    )
    UNION ALL
    SELECT
        moves + 1, cluster_number,
        coalesce(avg(lat) FILTER (is_nearest), centre_lat),
        coalesce(avg(lng) FILTER (is_nearest), centre_lng),
        count(*) FILTER (is_nearest),
        avg(kudos_count) FILTER (is_nearest)
    FROM (
        SELECT
            *,
            1 = row_number() OVER (
                PARTITION BY point
                ORDER BY (lat - centre_lat) ^ 2 + (lng - centre_lng) ^ 2, cluster_number
            ) AS is_nearest
        FROM centres JOIN points ON moves < 10
    )
    GROUP BY moves, cluster_number, centre_lat, centre_lng
)
SELECT * EXCLUDE (moves) FROM centres WHERE moves = 10
