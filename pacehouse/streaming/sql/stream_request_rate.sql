SELECT
    athlete_id,
    time_bucket(INTERVAL 5 MINUTE, fetched_at) - to_minutes(minutes_back) AS window_start,
    count(*) AS request_count,
    request_count > 100 AS over_limit
FROM (SELECT athlete_id, fetched_at, unnest([0, 5, 10]) AS minutes_back FROM api_pages)
GROUP BY athlete_id, window_start
