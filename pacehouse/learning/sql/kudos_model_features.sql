SELECT
    id, athlete_id, kudos_count,
    isodow(start_date)::INTEGER AS start_weekday,
    distance / 1609 AS miles,
    CASE WHEN distance > 0 THEN moving_time / miles END AS seconds_per_mile,
    length(name)::INTEGER AS name_length,
    count(*) OVER earlier AS earlier_runs,
    avg(kudos_count) OVER earlier AS earlier_avg_kudos,
    avg(kudos_count) OVER recent AS recent_avg_kudos,
    (epoch_us(start_date) - epoch_us(max(start_date) OVER earlier)) / 3600e6 AS rest_hours
FROM ${unambiguous_runs}
WINDOW
    earlier AS (
        PARTITION BY athlete_id ORDER BY start_date
        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP
    ),
    recent AS (
        PARTITION BY athlete_id ORDER BY start_date
        RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND CURRENT ROW EXCLUDE GROUP
    )
