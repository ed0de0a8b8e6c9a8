SELECT workout_type, avg(kudos_count) AS average_kudos, avg(average_speed) AS average_speed
FROM activities
WHERE type = 'Run'
GROUP BY ALL
ORDER BY average_kudos DESC NULLS FIRST
