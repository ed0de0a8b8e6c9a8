WITH zones AS (
    -- The list also holds three-letter and System V names that are not IANA's.
    SELECT name AS zone
    FROM pg_timezone_names()
    WHERE name NOT LIKE 'SystemV/%' AND (length(name) != 3 OR name IN (
        'CET', 'EET', 'EST', 'GMT', 'HST', 'MET', 'MST', 'PRC', 'ROC', 'ROK', 'UCT', 'UTC', 'WET'
    ))
),
runs AS (
    SELECT timezone(zone, timezone('UTC', start_date)) AS wall_clock, kudos_count
    FROM activities LEFT JOIN zones ON zone = timezone
    WHERE type = 'Run'
)
SELECT
    isodow(wall_clock)::INTEGER AS local_weekday,
    hour(wall_clock)::INTEGER AS local_hour,
    count(*) AS run_count,
    avg(kudos_count) AS avg_kudos
FROM runs
GROUP BY ALL
