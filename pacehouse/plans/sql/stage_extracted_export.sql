SELECT
    pages.run_at::DATE AS export_date,
    extracted.* EXCLUDE (request_id) REPLACE (
        nullif(name, '') AS name,
        nullif(type, '') AS type,
        nullif(workout_type, '') AS workout_type,
        nullif(location_country, '') AS location_country,
        nullif(timezone, '') AS timezone
    )
FROM ${extract_new_activities} AS extracted
JOIN api_pages AS pages ON pages.request_id = extracted.request_id
