SELECT
    grouping(activity_year) = 1 AS all_years,
    grouping(type) = 1 AS all_types,
    grouping(location_country) = 1 AS all_countries,
    activity_year, type, location_country,
    count(*) AS activity_count,
    count(DISTINCT athlete_id) AS athletes,
    sum(distance) / 1609 AS miles,
    sum(moving_time) / 3600 AS hours,
    avg(kudos_count) AS avg_kudos
FROM (SELECT *, year(start_date)::INTEGER AS activity_year FROM activities)
GROUP BY CUBE (activity_year, type, location_country)
HAVING activity_count > 0
