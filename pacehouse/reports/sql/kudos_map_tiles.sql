SELECT
    cells_per_degree,
    floor(lat * cells_per_degree)::INTEGER AS cell_y,
    floor(lng * cells_per_degree)::INTEGER AS cell_x,
    count(*) AS activity_count,
    count(DISTINCT athlete_id) AS athletes,
    coalesce(sum(kudos_count), 0)::BIGINT AS total_kudos,
    avg(kudos_count) AS avg_kudos
FROM (SELECT *, unnest([1, 16, 256]) AS cells_per_degree FROM ${placed_activities})
GROUP BY ALL
